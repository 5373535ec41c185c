"""The dataset manifest against a tree built plainly in one place."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from sitetally.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_row(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(nodes, fanout):
    """The root, and each leaf's siblings level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i - i % fanout
            path.append(["".join(nodes[first:i]), "".join(nodes[i + 1:first + fanout])])
        nodes = [sha("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
        at = [i // fanout for i in at]
    return nodes[0], paths


def plain_proofs(rows, fanout):
    """(id, leaf, subroot, root, path) of rows (doc_id, source, lang, n_chars, text)."""
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for lang in order:
        leaves = sorted((r[0] is not None, r[0] or 0, plain_row(r)) for r in groups[lang])
        trees.append((leaves, *plain_tree([leaf for *_, leaf in leaves], fanout)))
    root, upper = plain_tree([subroot for _, subroot, _ in trees], fanout)
    return sorted((key if known else None, leaf, subroot, root, path + top)
                  for (leaves, subroot, paths), top in zip(trees, upper)
                  for (known, key, leaf), path in zip(leaves, paths))


@pytest.mark.parametrize("fanout, block_levels, langs", [
    (2, 2, ["en"]), (2, 3, ["en", None, "é", "de", "zz"]), (3, 1, ["en", "fr"]), (2, 12, ["en", "fr", None])])
def test_proofs_equal_a_plain_tree(spark, fanout, block_levels, langs):
    rng = random.Random(len(langs) * fanout)
    rows = [(2**60 + i, rng.choice(["a", None]), langs[0] if i % 3 else rng.choice(langs), rng.choice([None, i]),
             rng.choice([None, "", "é\n" * i, "x" * i])) for i in range(rng.randint(90, 130))]
    rows += rows[:3]  # repeated rows are leaves of their own
    docs = spark.createDataFrame([(*r, "other") for r in rows], "doc_id long, source string, lang string, "
                                 "n_chars long, text string, leaf string").repartition(5)
    got = merkle.prove(docs, fanout=fanout, block_levels=block_levels).collect()
    assert all(r.claimed == r.leaf for r in got)
    assert sorted((r.id, r.leaf, r.subroot, r.root, r.path) for r in got) == plain_proofs(rows, fanout)


def test_a_changed_row_leads_to_another_root(spark):
    rows = [(i, None, "en", i % 5 or None, f"text {i}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    claim = {"n_chars": F.when(F.col("doc_id") < 10, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    proofs = merkle.prove(docs, claim=claim, block_levels=3)
    told = {r.id: r.same for r in proofs.select(
        "id", (merkle.fold(F.col("claimed"), F.col("path")) == F.col("root")).alias("same")).collect()}
    assert told == {i: i >= 10 or i % 5 == 0 for i in range(40)}


def test_a_few_rows_or_none(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    one = merkle.prove(spark.createDataFrame([(None, None, None, None, None)], schema)).collect()
    assert [(r.id, r.leaf, r.root, r.path) for r in one] == [(None, sha("-----"), sha("-----"), [])]
    assert merkle.prove(spark.createDataFrame([], schema)).count() == 0
