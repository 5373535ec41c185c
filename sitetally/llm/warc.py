"""Derive metadata and plain-text records from web archive responses.

Each response gives two records: metadata (title, language, links, and what
the server said) and a conversion to plain text.  Both name the response in
WARC-Refers-To and carry its target, date and payload digest on, and each
names the other, so a text can be traced to its page and back.
"""

from __future__ import annotations

import html
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally.llm.html_text import Page

LINE = "\r\n"
#: A record ends with two empty lines' worth of line breaks.
RECORD_END = LINE * 2


def one_line(raw: str) -> str:
    return " ".join(html.unescape(raw).split())


def describe(page: str | None) -> tuple[str, str, str]:
    """Plain text of the whole page, its title and language, and its links line by line."""
    read = Page(page)
    fields = [f"{name}: {one_line(value)}" for name, value in (("title", read.title), ("language", read.language)) if value]
    links = [f"outlink: {one_line(link)}" for link in read.links]
    return read.text([True] * len(read.tags)), LINE.join(fields), LINE.join(links)


def described(payload: Column) -> Column:
    def each(pages: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in pages:
            yield pd.DataFrame([describe(p) for p in batch], columns=["text", "about", "links"])

    return F.pandas_udf(each, "text string, about string, links string").asNondeterministic()(payload)


def digest(content: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in base 32, as web archives write it."""
    digits = F.sha1(content.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(digits, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.concat(F.lit("sha1:"), F.translate(
        F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"))


def derived_id(source_id: Column, kind: str) -> Column:
    """Record identifier that reruns repeat: a hash of the source's identifier and the kind."""
    h = F.md5(F.concat(source_id, F.lit(kind)).cast("binary"))
    parts = [F.substring(h, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def header_line(name: str, value: Column) -> Column:
    """``name: value`` with a line break; nothing when the value is NULL."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(LINE)), F.lit(""))


def derive(responses: DataFrame) -> DataFrame:
    """Two records for each row of ``responses``.

    ``responses`` has the text columns record_id, target_uri, date, http_header
    and payload; payload_digest is used where present and computed otherwise.
    Missing values leave their header out; a NULL payload counts as empty.  The
    records of a response without an identifier get theirs from its target, date
    and content.  Repeated responses give repeated records.  Columns: record_type, record_id,
    refers_to, target_uri, date, payload_digest, block_digest, header, block.
    """
    payload = F.coalesce(F.col("payload"), F.lit(""))
    given = F.col("payload_digest") if "payload_digest" in responses.columns else F.lit(None)
    source = responses.select(
        F.col("record_id").alias("refers_to"), "target_uri", "date", "http_header",
        F.coalesce(given, digest(payload)).alias("payload_digest"), described(payload).alias("page"))
    source_id = F.coalesce("refers_to", F.to_json(F.struct("target_uri", "date", "payload_digest")))
    metadata_id = derived_id(source_id, "metadata")
    conversion_id = derived_id(source_id, "conversion")
    server_said = F.transform(F.filter(F.split(F.coalesce("http_header", F.lit("")), r"\r?\n"),
                                       lambda x: x != ""), lambda x: F.concat(F.lit("http: "), x))
    about = F.concat_ws(LINE, F.filter(F.array(
        F.concat(F.lit("conversion: "), conversion_id), F.col("page.about"),
        F.array_join(server_said, LINE), F.col("page.links")), lambda x: x != ""))
    kinds = F.explode(F.array(
        F.struct(F.lit("metadata").alias("record_type"), metadata_id.alias("record_id"),
                 conversion_id.alias("with_id"), F.lit("application/warc-fields").alias("content_type"),
                 F.concat(about, F.lit(LINE)).alias("block")),
        F.struct(F.lit("conversion").alias("record_type"), conversion_id.alias("record_id"),
                 metadata_id.alias("with_id"), F.lit("text/plain; charset=utf-8").alias("content_type"),
                 F.col("page.text").alias("block"))))
    kept = ["refers_to", "target_uri", "date", "payload_digest"]
    records = source.select(*kept, kinds.alias("r")).select(*kept, "r.*").withColumn(
        "block_digest", digest(F.col("block")))
    header = F.concat(
        F.lit(f"WARC/1.1{LINE}"), header_line("WARC-Type", F.col("record_type")),
        header_line("WARC-Record-ID", F.col("record_id")),
        header_line("WARC-Refers-To", F.col("refers_to")),
        header_line("WARC-Refers-To-Target-URI", F.col("target_uri")),
        header_line("WARC-Refers-To-Date", F.col("date")),
        header_line("WARC-Target-URI", F.col("target_uri")), header_line("WARC-Date", F.col("date")),
        header_line("WARC-Concurrent-To", F.col("with_id")),
        header_line("WARC-Source-Payload-Digest", F.col("payload_digest")),
        header_line("WARC-Block-Digest", F.col("block_digest")),
        header_line("Content-Type", F.col("content_type")),
        header_line("Content-Length", F.octet_length("block")))
    return records.select("record_type", "record_id", "refers_to", "target_uri", "date",
                          "payload_digest", "block_digest", header.alias("header"), "block")


def write_files(records: DataFrame, path: str) -> None:
    """Write records as archive files under ``path``, one per partition."""
    records.select(F.concat("header", F.lit(LINE), "block").alias("value")).write.option(
        "lineSep", RECORD_END).text(path)
