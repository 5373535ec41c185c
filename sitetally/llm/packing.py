"""Pack tokenized documents into training sequences, shortest pack first.

Each document becomes its token ids and one closing id, cut into pieces no
longer than a sequence.  Only the histogram of piece lengths, one number per
possible length, reaches the driver.  ``pack_histogram`` fills sequences from
it, longest pieces first, each into the emptiest sequence that has room, and
returns packing patterns with the number of sequences that follow each.  The
patterns are then dealt back to the pieces by rank: the k-th piece of a length
takes the k-th slot that the patterns hold for that length.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from sitetally.llm.common import read_table, stored

SEQUENCE_TOKENS = 2048
CLOSING_ID = 1
TOKENIZER = "byte_bpe_50k.json"
#: White space in a row from which on the fast encoder could run out of stack; such texts go to the slower one.
LONG_SPACE = 20_000
#: How byte-level tokenizer files of this kind split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Pattern(NamedTuple):
    """``count`` sequences that hold the same runs of (length, pieces), in this order."""
    runs: tuple[tuple[int, int], ...]
    count: int


class Slots(NamedTuple):
    """Slots by length and rank: arrays sorted by ``key``, the length and first rank together."""
    key: np.ndarray
    first_rank: np.ndarray
    pieces: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


RANK_BITS = 44


def pack_histogram(lengths: Mapping[int, int], room: int = SEQUENCE_TOKENS) -> list[Pattern]:
    """Packing patterns for ``lengths`` (length -> pieces), none longer than ``room``.

    Takes the lengths longest first.  All pieces of a length go at once: into
    the emptiest open sequences while those have room, then into new ones, as
    many to each as fit.  Every step uses up a length or a pattern, so there
    are at most a few patterns per length, whatever the number of pieces.
    """
    open_: list[tuple[int, int, Pattern]] = []  # emptiest first
    done: list[Pattern] = []
    serial = 0

    def put(runs: tuple[tuple[int, int], ...], count: int, left: int) -> None:
        nonlocal serial
        serial += 1
        if count and left:
            heapq.heappush(open_, (-left, serial, Pattern(runs, count)))
        elif count:
            done.append(Pattern(runs, count))

    for length in sorted(lengths, reverse=True):
        n = lengths[length]
        while n and open_ and -open_[0][0] >= length:
            left, _, (runs, count) = heapq.heappop(open_)
            each = min(-left // length, -(-n // count))  # pieces to each of these sequences
            used = min(count, n // each)
            put(runs, count - used, -left)
            put((*runs, (length, each)), used, -left - each * length)
            n -= used * each
        each = room // length
        put(((length, each),), n // each, room - each * length)
        if n % each:
            put(((length, n % each),), 1, room - n % each * length)
    return done + [pattern for _, _, pattern in sorted(open_)]


def slots_of(patterns: list[Pattern]) -> Slots:
    """Number the sequences of all patterns and list their slots by length and rank."""
    rows, taken, sequence = [], {}, 0
    for runs, count in patterns:
        offset = 0
        for length, pieces in runs:
            first = taken.get(length, 0)
            rows.append((length << RANK_BITS | first, first, pieces, sequence, offset))
            taken[length] = first + pieces * count
            offset += length * pieces
        sequence += count
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return Slots(*table.T.copy())


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Byte strings and special strings of a byte-level tokenizer file, with their ids.

    The file writes a byte as itself where that is a printable character, and
    the others in order from character 256 on.
    """
    with open(path, encoding="utf-8") as f:
        rules = json.load(f)
    splitter = rules["pre_tokenizer"] or {}
    if (splitter.get("type"), splitter.get("add_prefix_space"), splitter.get("use_regex")) != (
            "ByteLevel", False, True) or rules["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in printed}
    byte |= {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*printed}))}
    special = {t["content"]: t["id"] for t in rules["added_tokens"]}
    vocabulary = rules["model"]["vocab"]
    plain = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    merges = (pair.split(" ") if isinstance(pair, str) else pair for pair in rules["model"]["merges"])
    merged = [vocabulary["".join(pair)] for pair in merges]
    if merged != sorted(merged):
        raise ValueError(f"{path} does not number its entries in the order of its merges")
    return plain, special


def has_long_space(text: str) -> bool:
    return len(text) >= LONG_SPACE and any(m.end() - m.start() >= LONG_SPACE for m in re.finditer(r"\s+", text))


def cut(docs: DataFrame, tokenizer: str, doc_id: str, text: str, room: int,
        closing_id: int) -> DataFrame:
    """Pieces (doc_id, start, length, ids_crc32, doc_tokens) with their rank in the task.

    ``rank`` counts earlier pieces of the same length in the same ``part``.
    """
    plain, special = read_vocabulary(tokenizer)  # sent along: executors need no copy of the file
    with open(tokenizer, encoding="utf-8") as f:
        rules = f.read()
    id_type = docs.schema[doc_id].dataType

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=plain, special_tokens=special)
        slower = None
        seen = np.zeros(room + 1, np.int64)
        part = TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc, content in zip(batch["doc_id"], batch["text"]):
                content = content or ""
                if has_long_space(content):
                    slower = slower or Tokenizer.from_str(rules)
                    found = slower.encode(content, add_special_tokens=False).ids
                elif any(s in content for s in special):
                    found = model.encode(content, allowed_special="all")
                else:
                    found = model.encode_ordinary(content)
                ids = np.array([*found, closing_id], "<u4")
                for start in range(0, len(ids), room):
                    piece = ids[start:start + room]
                    length = len(piece)
                    rows.append((doc, start, length, zlib.crc32(piece), len(ids), part, seen[length]))
                    seen[length] += 1
            out = pd.DataFrame(rows, columns=names)
            out["doc_id"] = pd.Series([r[0] for r in rows], dtype=object)
            yield out

    schema = T.StructType([T.StructField("doc_id", id_type)] + [
        T.StructField(name, T.LongType()) for name in (
            "start", "length", "ids_crc32", "doc_tokens", "part", "rank")])
    names = schema.names
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        per_task, schema)


def pack(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
         room: int = SEQUENCE_TOKENS, closing_id: int = CLOSING_ID) -> DataFrame:
    """Every piece of every row of ``docs`` with its sequence and offset there.

    ``tokenizer`` is the path of a byte-level tokenizer file on the driver.
    Columns: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.
    A NULL or empty text is the closing id alone.  Repeated rows are packed as
    often as they occur.  An empty table gives an empty result.
    """
    pieces = stored(cut(docs, tokenizer, doc_id, text, room, closing_id), "packing-pieces")
    totals = stored(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "packing-totals")
    lengths = {r.length: r.n for r in totals.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = slots_of(pack_histogram(lengths, room))

    def place(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for length, rank in batches:
            rank = rank.to_numpy()
            at = np.searchsorted(slots.key, length.to_numpy() << RANK_BITS | rank, "right") - 1
            beyond = rank - slots.first_rank[at]
            yield pd.DataFrame({
                "sequence_id": slots.sequence[at] + beyond // slots.pieces[at],
                "offset": slots.offset[at] + beyond % slots.pieces[at] * length.to_numpy()})

    placed = F.pandas_udf(place, "sequence_id long, offset long")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(offsets, ["part", "length"])
    return ranked.withColumn("at", placed("length", F.col("before") + F.col("rank"))).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "at.sequence_id", "at.offset")


def packing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences; the tokenizer lies in the folder TOKENIZER_DIR."""
    return pack(read_table(spark, data_dir, "documents"),
                os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
