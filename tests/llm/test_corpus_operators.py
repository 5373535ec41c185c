"""Operators on whole tables: mixing, packing, search, sharding, pages and archive records."""

from __future__ import annotations

import base64
import glob
import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sitetally.llm import html_text, mixing, packing, sharding, vector_search, warc

# -- mixing ---------------------------------------------------------------------


def plain_targets(sizes, weights, most=3):
    total, capped = sum(sizes), set()
    while True:
        free = [i for i in range(len(sizes)) if i not in capped]
        left = total - sum(most * sizes[i] for i in capped)
        level = left / sum(weights[i] for i in free) if free else 0
        over = {i for i in free if level * weights[i] > most * sizes[i]}
        if not over:
            return [most * sizes[i] if i in capped else level * weights[i] for i in range(len(sizes))]
        capped |= over


@pytest.mark.parametrize("sizes", [[10, 1000, 500], [1, 1, 1000, 5, 700, 3, 0], [7], [0, 0]])
def test_targets_match_resharing_step_by_step(spark, sizes):
    rows = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, source_size long")
    got = [r.target for r in mixing.source_targets(rows).orderBy("source").collect()]
    assert got == pytest.approx(plain_targets(sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))]))


def test_moment_inverts_the_integrated_schedule(spark):
    for schedule in (*mixing.SCHEDULES, (1.0, 1.0), (0.0, 4.0, 0.0)):
        rows = spark.range(1, 100).select((F.col("id") / 100).alias("q"))
        for r in rows.select("q", mixing.moment(F.col("q"), schedule).alias("t")).collect():
            steps = np.linspace(0, r.t, 20_001)
            w = np.interp(steps, np.linspace(0, 1, len(schedule)), schedule)
            assert np.trapezoid(w, steps) / mixing.integral(schedule) == pytest.approx(r.q, abs=1e-5)


def test_mix_meets_its_targets_and_keeps_columns(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * rng.randint(0, 40)) + " ", rng.choice(["a", "b", "c", "c", "c", None]), 1)
            for i in range(3000)] + [(None, None, "a", 1)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, position int")
    plan = mixing.plan_mix(docs, carry=["doc_id"])
    per_source = plan.groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect()
    assert len(per_source) == 4 and all(abs(r.taken - r.target) <= 20 for r in per_source)
    assert plan.agg(F.max("copies"), F.count("*")).first() == (3, 3003)
    assert plan.agg(F.sum("size")).first()[0] == sum(len((r[1] or "").split()) for r in rows)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == mixing.plan_mix(docs, carry=docs.columns).agg(
        F.sum("copies")).first()[0]
    assert mixing.mix(docs.limit(0)).count() == 0 and mixing.plan_mix(docs.limit(0)).count() == 0


def test_documents_come_in_training_order_with_their_positions(spark, scratch_dir):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice("abccc")) for i in range(2000)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(
        os.path.join(scratch_dir, "documents.parquet"))
    got = mixing.mixing_query(spark, scratch_dir).collect()
    assert sorted((r.doc_id, r.text, r.source) for r in got) == rows
    assert all(len(r.positions) == r.copies for r in got)
    first = [r.positions[0] if r.positions else 2.0 for r in got]
    assert first == sorted(first) and first[0] < 0.01 and first[-1] == 2.0
    for source, schedule in zip("abc", mixing.SCHEDULES):
        due = sorted((t, r.size) for r in got if r.source == source for t in r.positions)
        target = next(r.target for r in got if r.source == source)
        served = np.cumsum([0] + [size for _, size in due[:-1]])
        for (t, _), words in list(zip(due, served))[::50]:
            steps = np.linspace(0, t, 2001)
            demand = np.trapezoid(np.interp(steps, np.linspace(0, 1, len(schedule)), schedule), steps)
            assert demand / mixing.integral(schedule) == pytest.approx(words / target, abs=1e-4)


# -- packing --------------------------------------------------------------------

def test_patterns_hold_every_piece_once():
    rng = random.Random(6)
    for room in (8, 64, 2048):
        lengths = {n: rng.choice([1, 3, 1000, 10**9]) for n in rng.sample(range(1, room + 1), room // 4)}
        patterns = packing.pack_histogram(lengths, room)
        held = dict.fromkeys(lengths, 0)
        for runs, count in patterns:
            assert sum(n * pieces for n, pieces in runs) <= room
            for n, pieces in runs:
                held[n] += pieces * count
        assert held == lengths and len(patterns) <= 4 * room


@pytest.fixture(scope="module")
def byte_model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, packing.TOKENIZER)


def test_packed_pieces_give_back_the_documents(spark, byte_model):
    rng = random.Random(7)
    texts = [None, "", " ", "a<|endoftext|> b", "don't  stop\n\n now ", "x  y z", "é" * 9000] + [
        "".join(rng.choices(["the ", "cat", "'s", " ", "\n", "12", "é", "!? ", "\t"], k=rng.randint(1, 3000)))
        for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    pieces = packing.pack(docs, byte_model).collect()
    library, by_doc, filled = Tokenizer.from_file(byte_model), {}, {}
    for r in pieces:
        by_doc.setdefault(r.doc_id, []).append(r)
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc, text in enumerate(texts):
        ids, at = library.encode(text or "", add_special_tokens=False).ids + [1], 0
        for r in sorted(by_doc[doc], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes()) == r.ids_crc32
            at += r.length
        assert at == len(ids)
    for spans in filled.values():
        spans.sort()
        assert [a for a, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
        assert sum(n for _, n in spans) <= 2048
    tokens = sum(r.length for r in pieces)
    assert tokens > 0.9 * 2048 * len(filled)
    assert packing.pack(docs.limit(0), byte_model).count() == 0


def test_long_white_space_keeps_the_ids_of_the_library(spark, byte_model):
    texts = ["a" + " " * 3_000_000 + "b", "\n \t" * 400_000, "x" * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cut = packing.cut(docs, byte_model, "doc_id", "text", 1 << 30, 1)
    library = Tokenizer.from_file(byte_model)
    got = {r.doc_id: r.ids_crc32 for r in cut.collect()}
    assert got == {i: zlib.crc32(np.array(library.encode(t).ids + [1], "<u4").tobytes()) for i, t in enumerate(texts)}


# -- vector search --------------------------------------------------------------

def test_search_finds_the_true_neighbours(spark):
    rng = np.random.default_rng(8)
    points = rng.standard_normal((12, 16))[rng.integers(0, 12, 3000)] + 0.4 * rng.standard_normal((3000, 16))
    points = (points * rng.uniform(0.5, 2, (3000, 1))).astype("f4")
    points[1000:2000] = points[0]  # one very common vector
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [
        (5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    found = {}
    for r in vector_search.search(vectors, F.col("id") % 20 == 0).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert sorted(found) == list(range(0, 3000, 20))
    hits, exact = 0, points.astype(float) @ points.astype(float).T
    for q, ranked in found.items():
        assert sorted(ranked) == list(range(1, 21)) and q not in {v for v, _ in ranked.values()}
        scores = np.round(exact[q], 9)
        scores[q] = -np.inf
        want = np.lexsort((np.arange(3000), -scores))[:20]
        hits += len(set(want) & {v for v, _ in ranked.values()})
        assert all(s == pytest.approx(exact[q, v]) for v, s in ranked.values())
    assert hits > 0.9 * 20 * len(found)


def test_posting_lists_alone_find_most_neighbours(spark):
    """More vectors than are compared beforehand, in many lists, most of which no query reads."""
    rng = np.random.default_rng(9)
    centres = rng.standard_normal((60, 16))
    points = (centres[rng.integers(0, 60, 12_000)] + 0.3 * rng.standard_normal((12_000, 16))).astype("f4")
    assert len(points) > vector_search.FIRST_VECTORS
    rows = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, embedding array<float>")
    found = {}
    for r in vector_search.search(rows.repartition(4), F.col("id") < 40).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    scores = points[:40].astype(float) @ points.T.astype(float)
    scores[np.arange(40), np.arange(40)] = -np.inf
    hits = sum(len(found[q] & set(np.argsort(-scores[q])[:20].tolist())) for q in range(40))
    assert all(len(f) == 20 for f in found.values()) and hits >= 0.9 * 20 * 40


def test_search_over_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (1, [1.0, 1.0]), (2, [2.0, 0.0])],
                                "vec_id long, embedding array<float>")
    got = vector_search.search(few, F.col("id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(2, 2.0), (1, 1.0)]
    assert vector_search.search(few.limit(0), F.col("id") == 0).count() == 0


# -- sharding -------------------------------------------------------------------

def test_slots_are_even_and_mostly_stay_when_a_shard_goes():
    names = [f"s{i}" for i in range(10)]
    before = sharding.fill_slots(names, 10_007)
    counts = [before.count(n) for n in names]
    assert max(counts) - min(counts) <= 1 and before == sharding.fill_slots(names[::-1], 10_007)
    after = sharding.fill_slots(names[1:], 10_007)
    moved = sum(a != b for a, b in zip(before, after) if a != "s0")
    assert moved < 0.15 * len(before)
    with pytest.raises(ValueError):
        sharding.fill_slots(names, 100)


def test_slots_match_turns_taken_over_whole_preference_lists():
    names, slots = ["a", "b", "c"], 31
    liked = {}
    for name in names:
        first, step = xxhash.xxh64_intdigest(name, 1) % slots, xxhash.xxh64_intdigest(name, 2) % (slots - 1) + 1
        liked[name] = [(first + k * step) % slots for k in range(slots)]
        assert sorted(liked[name]) == list(range(slots))
    owner = {}
    while len(owner) < slots:
        name = names[len(owner) % 3]
        owner[next(s for s in liked[name] if s not in owner)] = name
    assert sharding.fill_slots(names, slots) == [owner[s] for s in range(slots)]


def test_shards_bear_odd_columns_repeated_rows_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "x"), (1, "x"), (None, "y")], "`a.b` long, shard string")
    placed = sharding.place(rows, F.col("`a.b`"), shards=["a", "b"], slots=7)
    assert placed.columns == ["a.b", "slot", "shard"] and placed.count() == 3
    assert placed.where("`a.b` = 1").select("shard").distinct().count() == 1
    assert sharding.place(rows.limit(0), F.col("`a.b`")).count() == 0


def test_every_row_gets_a_shard(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"),
                                    F.col("id").alias("n"), F.lit("x").alias("slot"))
    placed = sharding.place(rows, F.col("doc_id"), spare_key=F.col("n"), shards=["a", "b", "c", "d"])
    counts = [r["count"] for r in placed.groupBy("shard").count().collect()]
    assert sum(counts) == 5000 and len(counts) == 4 and min(counts) > 1000
    assert placed.columns == ["doc_id", "n", "slot", "shard"]


# -- pages ----------------------------------------------------------------------

PARAGRAPHS = ["First paragraph of the text, long enough to look like one.",
              "Second &amp; last, with a <a href=/x>link</a> and\n  odd   spaces in it."]
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><ul class="menu"><li><a href=/>Home</a>
<li><a href=/a>About</a></ul><script>var t="</p>";</script>%s<div class="cookie-notice">We use cookies here.</div>
<div id=comments><p>A reader says that this is a very good text indeed.</p></div><footer>&copy; us</footer>"""
WANTED = ("Title\nFirst paragraph of the text, long enough to look like one.\n"
          "Second & last, with a link and odd spaces in it.")


@pytest.mark.parametrize("wrap", ["<article>%s</article>", "<div id=content>%s</div>", "<main><b>%s</main>"])
def test_main_text_leaves_the_surroundings_out(wrap):
    body = "<h1>Title</h1>" + "".join(f"<p>{p}" for p in PARAGRAPHS)
    assert html_text.Page(PAGE % (wrap % body)).main_text() == WANTED


LONG = [f"Sentence {i} of a text that goes on for a while, as the text of an article does." for i in range(8)]
CARD = "<article><h3><a href=/next>Another story</a></h3><p>What it is about.</p></article>"


@pytest.mark.parametrize("page", ["<body>%s<div>%s</div>", "<body><main>%s<div>%s</div></main>",
                                  "<body>%s<article>%s</article>"])
def test_a_card_marked_as_article_is_not_the_text(page):
    body = "".join(f"<p>{p}</p>" for p in LONG)
    assert html_text.Page(page % (CARD, body)).main_text() == "\n".join(LONG)


@pytest.mark.parametrize("cut", [2, 4, 6])
@pytest.mark.parametrize("page", ["<body>%s", "<body><main>%s</main>"])
def test_an_article_in_two_marked_parts_stays_whole(page, cut):
    parts = ["".join(f"<p>{p}</p>" for p in part) for part in (LONG[:cut], LONG[cut:])]
    body = "<article>%s</article><article>%s</article>" % tuple(parts)
    assert html_text.Page(page % body).main_text() == "\n".join(LONG)


@pytest.mark.parametrize("body", [
    "<div id=page>{nav}<div class=story><div class=section>{0}</div><div class=section>{1}</div><div class=section>{2}</div></div></div>",
    "<div>{nav}<section>{0}{1}</section><section><h2>Needed</h2><ul><li>Flour<li>Two eggs</ul></section>{2}</div>",
    "<div>{nav}<div class=text>{0}{1}{2}</div><div><h2>Sources</h2><a href=/1>The first source</a><br><a href=/2>Another</a></div></div>",
    "{nav}<div><div>{0}</div><table><tr><td>1990<td>12<tr><td>2000<td>15</table>{1}{2}</div>",
    "{nav}<h1>A title</h1><div>{0}{1}{2}</div>"])
def test_thin_parts_of_an_article_stay(body):
    """All that these pages show is the article, but for a menu without a mark, a card and comments."""
    parts = ["".join(f"<p>{p}</p>" for p in part) for part in (LONG[:5], LONG[5:7], LONG[7:])]
    whole = html_text.Page(body.format(*parts, nav=""))
    menu = "<ul><li><a href=/>Home</a><li><a href=/new>What is new</a></ul>"
    page = "<body>" + body.format(*parts, nav=menu) + CARD + f"<div id=comments><p>{LONG[0]}</p></div>"
    assert html_text.Page(page).main_text() == whole.text([True] * len(whole.tags))


@pytest.mark.parametrize("attributes, shown", [
    ('style="overflow:hidden"', True), ("data-hidden='false'", True), ("data-to=/hidden/page", True),
    ('title="its role = menu"', True), ("data-class=sidebar", True), ("hidden", False), ('Hidden=""', False),
    ('style="x" aria-hidden = "true"', False), ("lang=en role=navigation", False), ("class='sidebar'", False)])
def test_an_attribute_counts_by_its_own_name(attributes, shown):
    page = f"<body><div {attributes}><p>{LONG[0]}</p><p>{LONG[1]}</p></div><p>{LONG[2]}</p><p>{LONG[3]}</p>"
    assert (LONG[0] in html_text.Page(page).main_text()) == shown


@pytest.mark.parametrize("frame", [
    '<div class="content has-sidebar">%s</div>', '<div class="elementor-widget-text-editor">%s</div>',
    "<form action='/'>%s</form>", "<div class=widget>%s</div>", "<div id=right_sidebar><main>%s</main></div>"])
def test_a_frame_around_the_text_is_not_set_aside(frame):
    body = "".join(f"<p>{p}</p>" for p in LONG[:6]) + f"<section id=related-work><p>{LONG[6]}</p></section>"
    beside = f"<div class='widget sidebar-2'><p>{LONG[7]}</p></div><div id=comments><p>{' '.join(LONG * 3)}</p></div>"
    for marked in ("%s", "<article>%s</article>"):
        page = "<body>" + frame % (marked % body) + beside
        assert html_text.Page(page).main_text() == "\n".join(LONG[:7])


def test_notices_and_forms_alone_are_no_text():
    for page in ("<div class=cookie-notice>We use cookies.</div>", "<form><label>Name</label><input></form>"):
        assert html_text.Page(f"<body>{page}<footer>us</footer>").main_text() == ""


@pytest.mark.parametrize("before", [
    "<html><head><title>T</title><meta charset=utf-8><body>", "<head><style>p{}</style>", '<svg class="x" />', "<svg/>",
    "<video-js>%s</video-js>", "<svg-icon></svg-icon>", "<div><video src=/v/>no player</div>",
    "<script src='x' />", "<script>var a</script foo>", "<svg><title>t</title><path d='M0'/><text>x</text></svg>"])
def test_silent_elements_end_where_they_should(before):
    page = before.replace("%s", "") + f"<p>{LONG[0]} <svg><g></g></svg>{LONG[1]}</p><p>{LONG[2]}</p>"
    read = html_text.Page(page)
    assert read.main_text() == read.text([True] * len(read.tags)) == f"{LONG[0]} {LONG[1]}\n{LONG[2]}"


def test_odd_pages(spark):
    pages = {None: "", "": "", "plain  text": "plain text", "<p>a<br>b": "a\nb", "<!-- x": "", "a < b": "a < b",
             "<table><tr><td>a<td>b</table>": "a\nb", "<div>" * 5000 + "deep": "deep", "&nbsp;": ""}
    rows = spark.createDataFrame([(h,) for h in pages], "html string")
    got = rows.select("html", html_text.main_text(F.col("html")).alias("text"))
    assert {r.html: r.text for r in got.collect()} == pages


def test_page_facts_come_from_elements():
    page = """<html data-lang=xx lang="en-GB"><!-- <a href=/comment> --><svg><title>no</title></svg><title>A &amp; B</title>
    <script>'<a href="/script">'</script><a data-href=/no href='/yes'>x</a><a name=here>y</a>"""
    text, about, links = warc.describe(page)
    assert (text, about, links) == ("xy", "title: A & B\r\nlanguage: en-GB", "outlink: /yes")


def test_unclosed_elements_take_no_time():
    began = time.perf_counter()
    for piece in ("<a ", "<a '", '<p "', "<title ", "<!-", "</"):
        warc.describe(piece * 100_000)
    assert time.perf_counter() - began < 6


def test_responses_without_identifier_are_told_apart(spark):
    rows = [(None, "http://a/1", None, None, "x"), (None, "http://a/2", None, None, "x")] * 2
    schema = "record_id string, target_uri string, date string, http_header string, payload string"
    records = warc.derive(spark.createDataFrame(rows, schema)).collect()
    assert len(records) == 8 and len({r.record_id for r in records}) == 4
    assert not any("WARC-Refers-To:" in r.header for r in records)
    assert warc.derive(spark.createDataFrame([], schema)).count() == 0


# -- archive records ------------------------------------------------------------

def test_records_written_and_read_back(spark, scratch_dir):
    responses = spark.createDataFrame(
        [("<urn:uuid:1>", "http://a/é", "2025-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: x\r\n",
          "<html lang=fr><title>T &amp; U</title><p>Été</p><a href='/b'>b</a>"),
         ("<urn:uuid:2>", None, None, None, None)],
        "record_id string, target_uri string, date string, http_header string, payload string")
    path = os.path.join(scratch_dir, "records")
    warc.write_files(warc.derive(responses), path)
    raw = b"".join(open(f, "rb").read() for f in sorted(glob.glob(f"{path}/part-*")))
    records = []
    while raw:
        header, rest = raw.split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        assert rest[size:size + 4] == b"\r\n\r\n"
        sha1 = base64.b32encode(hashlib.sha1(rest[:size]).digest()).decode()
        assert fields["WARC-Block-Digest"] == f"sha1:{sha1}"
        records.append((fields, rest[:size].decode()))
        raw = rest[size + 4:]
    assert len(records) == 4
    by_kind = {(f["WARC-Refers-To"], f["WARC-Type"]): (f, b) for f, b in records}
    about, told = by_kind["<urn:uuid:1>", "metadata"]
    text, said = by_kind["<urn:uuid:1>", "conversion"]
    assert said == "Été\nb" and text["WARC-Target-URI"] == "http://a/é"
    assert about["WARC-Concurrent-To"] == text["WARC-Record-ID"]
    assert re.findall(r"(?m)^(title|http|outlink): (.*?)\r?$", told) == [
        ("title", "T & U"), ("http", "HTTP/1.1 200 OK"), ("http", "Server: x"), ("outlink", "/b")]
    assert by_kind["<urn:uuid:2>", "conversion"][1] == ""
