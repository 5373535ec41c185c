"""Quality rules for texts, run as a short-circuit cascade.

A text is kept when it breaks none of the rules.  Rules differ widely in cost
(counting one character against comparing all five-word windows) and in how
many texts they reject.  ``order_rules`` times every rule on a small sample and
puts the rule with the most rejections per second first, each next one judged
on the texts that the earlier ones let through.  A text leaves the cascade at
the first rule it breaks, so most bad texts never reach the costly rules.  The
order changes the running time alone: the verdict is the same in any order.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import Callable, NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally.llm.common import free_name, read_table

WINDOW = 5
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"


class TextFacts:
    """What the rules ask about one text; each fact is computed when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode("utf-8", "surrogatepass").split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, WHITE_SPACE))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def n_lines(self) -> int:
        return sum(1 for line in self.text.split("\n") if line.strip(WHITE_SPACE))

    @cached_property
    def n_dup_lines(self) -> int:
        lines = [line for line in self.text.split("\n") if line.strip(WHITE_SPACE)]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside five-word windows that occur at least twice in the text."""
        n = self.n_words
        if n <= WINDOW:
            return 0
        number = {w: i for i, w in enumerate(dict.fromkeys(self.words))}
        ids = np.fromiter(map(number.__getitem__, self.words), np.int64, n)
        codes, size = ids, len(number)
        for k in range(1, WINDOW):
            if size * len(number) >= 2**62:  # renumber before the codes could overflow
                codes = np.unique(codes, return_inverse=True)[1]
                size = int(codes.max()) + 1
            codes, size = codes[:-1] * len(number) + ids[k:], size * len(number)
        _, which, times = np.unique(codes, return_inverse=True, return_counts=True)
        repeated = times[which] > 1
        covered = np.zeros(n, bool)
        for k in range(WINDOW):
            covered[k:k + len(repeated)] |= repeated
        return int(covered.sum())

    @cached_property
    def capital_share(self) -> float:
        """Share of capitals among the letters that have two cases."""
        upper = sum(map(str.isupper, self.text))
        return upper / max(1, upper + sum(map(str.islower, self.text)))


class Rule(NamedTuple):
    name: str
    breaks: Callable[[TextFacts], bool]


def too_few_words(t: TextFacts) -> bool:
    return t.n_words < 10


def repeats_itself(t: TextFacts) -> bool:
    return 100 * t.n_repeat_words > 20 * t.n_words


def full_of_symbols(t: TextFacts) -> bool:
    return 10 * t.n_symbols > t.n_words


def shouts(t: TextFacts) -> bool:
    return t.capital_share > 0.6


def repeats_lines(t: TextFacts) -> bool:
    return 3 * t.n_dup_lines > t.n_lines


def odd_word_length(t: TextFacts) -> bool:
    """Single letters set apart, or long strings without white space, such as encoded data."""
    return not 1.5 * t.n_words <= t.word_chars <= 200 * t.n_words


#: Rules every text must meet whatever else is asked.
BASE_RULES = (Rule("too_few_words", too_few_words), Rule("repeats_itself", repeats_itself))
STYLE_RULES = (Rule("full_of_symbols", full_of_symbols), Rule("shouts", shouts),
               Rule("repeats_lines", repeats_lines), Rule("odd_word_length", odd_word_length))
RULES = BASE_RULES + STYLE_RULES


def order_rules(texts: Sequence[str | None], rules: Sequence[Rule] = RULES) -> list[Rule]:
    """Rules by rejections per second on ``texts``, each judged on what the earlier ones leave."""
    left, rest, ordered = list(texts), list(rules), []
    while rest and left:
        best = None
        for rule in rest:
            began = time.perf_counter()
            broken = [rule.breaks(TextFacts(t)) for t in left]
            cost = time.perf_counter() - began
            gain = sum(broken) / max(cost, 1e-9)
            if best is None or gain > best[0]:
                best = (gain, rule, broken)
        _, rule, broken = best
        ordered.append(rule)
        rest.remove(rule)
        left = [t for t, b in zip(left, broken) if not b]
    return ordered + rest


def sample_texts(docs: DataFrame, text: str = "text", rows: int = 400,
                 longest: int = 20_000) -> list[str]:
    """At most ``rows`` texts of at most ``longest`` characters, to time the rules on."""
    short = docs.select(F.col(text).alias("t")).where(F.length("t") <= longest)
    return [r.t for r in short.take(rows)]


def cascade(rules: Sequence[Rule], report: Sequence[str] = (),
            named: Sequence[Rule] = ()) -> Callable[[Column], Column]:
    """A column function text -> struct(broken, facts named in ``report``).

    ``broken`` is NULL for a text that is kept, else the name of a rule it breaks: the
    first one of ``named``, where given, which does not change with the cascade's order.
    """
    schema = ", ".join(["broken string", *(f"{name} long" for name in report)])

    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                facts = TextFacts(text)
                broken = next((r.name for r in rules if r.breaks(facts)), None)
                if broken:
                    broken = next((r.name for r in named if r.breaks(facts)), broken)
                rows.append((broken, *(getattr(facts, name) for name in report)))
            yield pd.DataFrame(rows, columns=["broken", *report])

    return F.pandas_udf(judge, schema).asNondeterministic()


def judge_quality(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text",
                  report: Sequence[str] = (), verdict: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``verdict``: the first of ``rules`` broken, if any, and reported facts.

    Whole texts are judged.  A NULL or empty text has no word and breaks
    ``too_few_words``.  Repeated rows get the same verdict.  An existing column
    named ``verdict`` is replaced.
    """
    ordered = order_rules(sample_texts(docs, text), rules)
    return docs.withColumn(verdict, cascade(ordered, report, rules)(F.col(text)))


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text breaks no rule, with their columns unchanged."""
    verdict = free_name(docs, "quality")
    judged = docs.withColumn(verdict, cascade(order_rules(sample_texts(docs, text), rules))(F.col(text)))
    return judged.where(F.col(verdict)["broken"].isNull()).select(
        *[F.col(f"`{c}`") for c in docs.columns])


def quality_rules_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed``: under 10 words, or over a fifth of the words in repeated
    windows.  ``kept``: no rule is broken.
    """
    facts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = judge_quality(docs, report=facts).select("doc_id", "quality.*")
    base_failed = (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", *facts, base_failed.alias("base_failed"),
                         F.col("broken").isNull().alias("kept"),
                         F.col("broken").alias("broken_rule"))
