"""Count the tokens of whole texts by merging byte-pair symbols in arrays.

The texts' pre-tokens, words with the space before them, repeat a great deal;
each distinct one is counted once per task and remembered.  New ones are held
together as one ragged array of symbols.  In every round each sequence merges
its own lowest-rank pair, all sequences at the same time, until no pair is
left that the vocabulary joins.  What survives is counted.

The merge table comes from a SentencePiece BPE model with byte fallback and
no text rewriting.  The counts equal those of the library.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally.llm.common import read_table

MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
SPACE = "▁"
NO_PAIR = np.int64(1 << 40)
#: Pre-tokens remembered per task, and characters merged at a time.
REMEMBERED = 400_000
CHUNK = 1 << 20
#: A sequence of more symbols would take too many rounds; its pairs go to a heap instead.
LONG = 1000


class Merges(NamedTuple):
    """Vocabulary as sorted arrays; symbols are numbered, single characters first."""
    chars: np.ndarray  # code points that occur in the vocabulary: symbol i is chars[i]
    cost: np.ndarray  # tokens that a surviving symbol stands for
    pairs: np.ndarray  # left symbol << 32 | right symbol
    rank: np.ndarray
    merged: np.ndarray
    one_by_one: np.ndarray  # by rank: equal or better merges may start from the result
    neighbours: np.ndarray  # code point pairs that stand side by side in some entry


def read_merges(model: bytes) -> Merges:
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    if not any(sp.is_byte(i) for i in range(sp.get_piece_size())):
        raise ValueError("the model has no byte fallback")
    if sp.encode("ﬁ①  a ", out_type=str) and sp.normalize("ﬁ①  a ") != (
            f"{SPACE}ﬁ①{SPACE}{SPACE}a{SPACE}"):
        raise ValueError("the model rewrites texts before it splits them")
    plain = {sp.id_to_piece(i): sp.get_score(i) for i in range(sp.get_piece_size())
             if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))}
    chars = sorted({c for piece in plain for c in piece})
    number = {c: i for i, c in enumerate(chars)}
    for piece in plain:
        number.setdefault(piece, len(number))
    cost = np.ones(len(number), np.int64)
    for c in chars:
        if c not in plain:
            cost[number[c]] = len(c.encode())

    ranks = {s: i for i, s in enumerate(sorted(set(plain.values()), reverse=True))}
    one_by_one, holders = np.zeros(len(ranks), bool), np.zeros(len(ranks), np.int64)
    rows, sides = [], set()
    for piece, score in plain.items():
        sides.update((ord(a) << 21) | ord(b) for a, b in zip(piece, piece[1:]))
        holders[ranks[score]] += len(piece) > 1
        for k in range(1, len(piece)):
            left, right = piece[:k], piece[k:]
            if left in number and right in number:
                rows.append((number[left] << 32 | number[right], ranks[score], number[piece]))
            for part in (left, right):
                if plain.get(part, np.inf) <= score:
                    one_by_one[ranks[plain[part]]] = True
    one_by_one |= holders > 1
    rows.sort()
    pairs, rank, merged = np.array(rows, np.int64).T
    return Merges(np.array([ord(c) for c in chars]), cost, pairs, rank, merged, one_by_one,
                  np.array(sorted(sides)))


def ranks_of(m: Merges, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    key = left << 32 | right
    at = np.minimum(np.searchsorted(m.pairs, key), len(m.pairs) - 1)
    known = (m.pairs[at] == key) & (left >= 0) & (right >= 0)
    return np.where(known, m.rank[at], NO_PAIR), m.merged[at]


def count_long(m: Merges, symbols: list[int]) -> int:
    """Tokens of one long sequence of known characters: best pair first, leftmost on ties."""
    table = dict(zip(m.pairs.tolist(), zip(m.rank.tolist(), m.merged.tolist())))
    after = [*range(1, len(symbols)), -1]
    before = list(range(-1, len(symbols) - 1))
    heap: list[tuple[int, int, int, int]] = []

    def offer(i: int) -> None:
        if i >= 0 and after[i] >= 0:
            key = symbols[i] << 32 | symbols[after[i]]
            if key in table:
                heapq.heappush(heap, (table[key][0], i, key, table[key][1]))

    for i in range(len(symbols)):
        offer(i)
    while heap:
        _, i, key, merged = heapq.heappop(heap)
        j = after[i]
        if symbols[i] < 0 or j < 0 or symbols[i] << 32 | symbols[j] != key:
            continue  # one of the two has been merged meanwhile
        symbols[i], symbols[j], after[i] = merged, -1, after[j]
        if after[i] >= 0:
            before[after[i]] = i
        offer(i)
        offer(before[i])
    return sum(int(m.cost[s]) for s in symbols if s >= 0)


def count_symbols(m: Merges, words: list[str]) -> np.ndarray:
    """Tokens of each word, all words merged together round by round."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    word = np.repeat(np.arange(len(words)), sizes)
    at = np.minimum(np.searchsorted(m.chars, codes), len(m.chars) - 1)
    known = m.chars[at] == codes
    symbol = np.where(known, at, -1)
    bytes_ = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
    total = np.bincount(word[~known], weights=bytes_[~known], minlength=len(words)).astype(np.int64)

    # Entries never span two characters that stand side by side in none of them: cut there.
    side = codes[:-1] << 21 | codes[1:]
    place = np.minimum(np.searchsorted(m.neighbours, side), len(m.neighbours) - 1)
    joined = (m.neighbours[place] == side) & (word[:-1] == word[1:])
    sequence = np.concatenate([[0], np.cumsum(~joined)]) if len(codes) else word
    sequence, symbol, word = sequence[known], symbol[known], word[known]
    if len(sequence) and (many := np.bincount(sequence) > LONG).any():
        for k in np.flatnonzero(many):
            a, b = np.searchsorted(sequence, [k, k + 1])
            total[word[a]] += count_long(m, symbol[a:b].tolist())
        short = ~many[sequence]
        sequence, symbol, word = sequence[short], symbol[short], word[short]

    rank = np.full(len(symbol), NO_PAIR)
    merged = np.zeros(len(symbol), np.int64)
    inner = np.flatnonzero(sequence[:-1] == sequence[1:])
    rank[inner], merged[inner] = ranks_of(m, symbol[inner], symbol[inner + 1])
    while len(symbol):
        starts = np.flatnonzero(np.concatenate([[True], sequence[1:] != sequence[:-1]]))
        lengths = np.diff(np.append(starts, len(symbol)))
        lowest = np.minimum.reduceat(rank, starts)
        over = lowest == NO_PAIR
        finished = np.repeat(over, lengths)
        if finished.any():
            total += np.bincount(word[finished], weights=m.cost[symbol[finished]],
                                 minlength=len(words)).astype(np.int64)
            stay = ~finished
            sequence, symbol, word, rank, merged = (
                x[stay] for x in (sequence, symbol, word, rank, merged))
            lowest, lengths = lowest[~over], lengths[~over]
            if not len(symbol):
                break
        chosen = np.flatnonzero(rank == np.repeat(lowest, lengths))
        first = np.concatenate([[True], sequence[chosen[1:]] != sequence[chosen[:-1]]])
        run = np.concatenate([[True], np.diff(chosen) != 1]) | first
        since = np.arange(len(chosen)) - np.flatnonzero(run)[np.cumsum(run) - 1]
        chosen = chosen[np.where(m.one_by_one[rank[chosen]], first, since % 2 == 0)]
        symbol[chosen] = merged[chosen]
        stay = np.ones(len(symbol), bool)
        stay[chosen + 1] = False
        changed = np.zeros(len(symbol), bool)
        changed[chosen] = True
        sequence, symbol, word, rank, merged, changed = (
            x[stay] for x in (sequence, symbol, word, rank, merged, changed))
        touched = changed.copy()
        touched[:-1] |= changed[1:]
        touched = np.flatnonzero(touched)
        last = touched[(touched == len(symbol) - 1)
                       | (sequence[touched] != sequence[np.minimum(touched + 1, len(symbol) - 1)])]
        rank[last] = NO_PAIR
        inner = np.setdiff1d(touched, last, assume_unique=True)
        rank[inner], merged[inner] = ranks_of(m, symbol[inner], symbol[inner + 1])
    return total


def pre_tokens(text: str) -> list[str]:
    """Runs of spaces with what follows them; a space is added in front of the text."""
    text = text.replace(SPACE, " ")
    if "  " in text or text[:1] == " ":
        return re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))
    return (SPACE + text.replace(" ", " " + SPACE)).split(" ") if text else []


class Counter:
    """Counts texts and remembers the pre-tokens it has met."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.known: dict[str, int] = {}

    def learn(self, words: list[str]) -> None:
        at = 0
        while at < len(words):
            end, size = at, 0
            while end < len(words) and (end == at or size + len(words[end]) <= CHUNK):
                size += len(words[end])
                end += 1
            self.known.update(zip(words[at:end], count_symbols(self.merges, words[at:end]).tolist()))
            at = end

    def count(self, texts: list[str | None]) -> list[int]:
        out, known = [], self.known
        for i in range(0, len(texts), 256):
            split = [pre_tokens(t or "") for t in texts[i:i + 256]]
            new = {w for words in split for w in words if w not in known}
            if new:
                self.learn(list(new))
            out += [sum(map(known.__getitem__, words)) for words in split]
            if len(known) > REMEMBERED:
                known.clear()
        return out


def token_count(model: str, text: Column) -> Column:
    """Tokens of whole texts under the model file ``model`` on the driver; 0 for NULL or empty."""
    with open(model, "rb") as f:
        merges = read_merges(f.read())

    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = Counter(merges)
        for batch in texts:
            yield pd.Series(counter.count(batch.tolist()), dtype="int64")

    return F.pandas_udf(count, "long").asNondeterministic()(text)


def token_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(
        os.path.join(os.environ["TOKENIZER_DIR"], MODEL), F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
