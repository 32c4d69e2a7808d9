"""Web archives (WARC): written from pages, and read back in parallel.

An archive is read in splits, and a split may begin anywhere.  Text between
two occurrences of the version line that opens a record may be a record, or a
page that quotes that line.  So each task only proposes records, each with the
place where its successor must begin.  Following these places from the start
of the file, the true records are those that are reached.  Tasks follow them
within their split; pointer jumping over the splits' few exits does the rest.

Spark may cut the same file into other splits at a later scan, for instance
after executors were lost.  So everything about splits comes from one scan.
Records that span several texts are put together in a second one, which knows
texts by their digests alone.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.sinks.storage import materialize, run_dir
from crashlens.sources.tables import read_table

MAGIC = "WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
HEADER_END = "\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

FIELDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of UTF-8 text in upper-case base 32, as archives note it."""
    digest = F.sha1(payload)
    # Five hexadecimal digits are four digits in base 32.
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for each row of pages (page_id, url, html; other columns are ignored).

    The payload is the html in UTF-8; null counts as empty.  Of equal payloads
    of at least min_revisit_bytes, the least page_id's is kept as a response,
    and the others' records only refer to it.  Rows that repeat that page_id
    are responses too.  Pages don't say when they were fetched; all records
    carry the given date.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "").alias("url"),
                        html.alias("html"), F.octet_length(html).alias("size"), base32_sha1(html).alias("digest"))
    repeated = (rows.where(F.col("size") >= min_revisit_bytes).groupBy(F.col("digest").alias("_digest"))
                .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"))
    # Written first: if it is small, Spark sees that and doesn't shuffle the pages.
    repeated = materialize(repeated, run_dir(spark, "repeated-payloads"))
    rows = rows.join(repeated, F.col("digest") == F.col("_digest"), "left")
    revisit = F.coalesce(F.col("first_id") != F.col("page_id"), F.col("first_id").isNotNull())
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit(HEADER_END))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    body = F.when(revisit, http).otherwise(F.concat(http, "html"))
    record = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: "), name(F.col("page_id")), F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {IDENTICAL}\r\nWARC-Refers-To: "), name(F.col("first_id")))).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit(HEADER_END), body)
    rows.select(record).write.option("lineSep", RECORD_END).text(path)


def _headers(text: str) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in text.split("\r\n"))}


def _page(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def parse_record(text: bytes) -> tuple[int, dict | None]:
    """Length that a record says it has, without its opening line, and its fields if the text holds all of it.

    -1 if the text doesn't begin like a record.
    """
    head, found, rest = text.partition(HEADER_END.encode())
    headers = _headers(head.decode(errors="replace"))
    size = headers.get("content-length", "")
    if not found or "warc-type" not in headers or not size.isdecimal():
        return -1, None
    length = len(head) + len(HEADER_END) + int(size) + len(RECORD_END)
    if length > len(text):
        return length, None
    http, _, payload = rest[:int(size)].partition(HEADER_END.encode())
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    revisit = headers["warc-type"] == "revisit"
    full_size = _headers(http.decode(errors="replace")).get("content-length", "")
    return length, {
        "intact": full_size.isdecimal() if revisit else digest == base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "page_id": _page(headers.get("warc-record-id", "")), "payload_digest": digest, "record_type": headers["warc-type"],
        "payload_bytes": (int(full_size) if full_size.isdecimal() else None) if revisit else len(payload),
        "refers_to": _page(headers.get("warc-refers-to", "")) if revisit else None}


def _check(page_ids: list, intact: list) -> None:
    """Only true records are held against their digests."""
    if broken := [p for p, good in zip(page_ids, intact) if not good]:
        raise ValueError(f"payloads that don't match their digests: pages {broken[:10]}")


def _texts(spark: SparkSession, path: str) -> DataFrame:
    """What stands between opening lines, in the file's order within each split."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        "value", F.sha2("value", 256).alias("digest"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"))


def _proposals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every text as a possible record, with places counted from the split's first text."""
    own, at, found = None, 0, []

    def done() -> pd.DataFrame:
        leads = {}
        for row in reversed(found):  # where the chain from this record leaves the split
            row["leaves"] = leads[row["at"]] = leads.get(row["next"], row["next"])
        return pa.RecordBatch.from_pandas(pd.DataFrame(found, columns=TEXT_KINDS.names).convert_dtypes(), TEXT_KINDS,
                                          preserve_index=False)

    for batch in batches:
        for text, digest, file, split in zip(*(batch[c].to_pylist() for c in ("value", "digest", "file", "split"))):
            if (file, split) != own:
                if found:
                    yield done()
                own, at, found = (file, split), 0, []
            text = text.encode()
            length, fields = parse_record(text)
            found.append({"file": file, "split": split, "at": at, "next": at + length + len(MAGIC) if length >= 0 else None,
                          "whole": fields is not None, "digest": digest, "size": len(text) + len(MAGIC), **(fields or {})})
            at += len(text) + len(MAGIC)
    if found:
        yield done()


_KINDS = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
PROPOSALS = f"file string, split long, at long, next long, leaves long, whole boolean, intact boolean, {FIELDS}"
TEXTS = f"{PROPOSALS}, digest string, size long"
TEXT_KINDS = pa.schema([(x.split()[0], _KINDS[x.split()[1]]) for x in TEXTS.split(", ")])


def _entries(proposals: DataFrame, folder: str) -> DataFrame:
    """The first true record of each split that has one: file, split, entry.

    Only places where some chain enters a split count here, so the table has a
    few rows for each split.  Each round doubles the length of the jumps.
    """
    first = proposals.groupBy("file").agg(F.min("at").alias("at"))
    entered = proposals.select("file", F.col("leaves").alias("at")).union(first).distinct()
    jumps = materialize(proposals.join(entered, ["file", "at"]).select("file", "split", "at", "leaves"), f"{folder}/jumps-0")
    reached = materialize(first, f"{folder}/reached-0")
    step, known = 0, reached.count()
    while True:
        step += 1
        onward = jumps.select("file", "at", F.col("leaves").alias("to"))
        reached = materialize(reached.union(
            reached.join(onward, ["file", "at"]).where("to is not null").select("file", F.col("to").alias("at"))).distinct(),
            f"{folder}/reached-{step}")
        if (now := reached.count()) == known:
            break
        known = now
        after = onward.select("file", F.col("at").alias("leaves"), "to")
        jumps = materialize(jumps.join(after, ["file", "leaves"], "left").select("file", "split", "at", F.col("to").alias("leaves")),
                            f"{folder}/jumps-{step}")
    places = proposals.select("file", "split", "at")
    return places.join(reached, ["file", "at"]).groupBy("file", "split").agg(F.min("at").alias("entry"))


def _walk(rows: pd.DataFrame) -> pd.DataFrame:
    """The records that the chain from the split's entry passes."""
    place = {at: i for i, at in enumerate(rows["at"])}
    follow, at, passed = rows["next"].tolist(), rows["entry"].iloc[0], []
    while at in place:
        passed.append(place[at])
        at = follow[place[at]]
    true = rows.iloc[passed].drop(columns="entry")
    whole = true[true["whole"]]
    _check(whole["page_id"].tolist(), whole["intact"].tolist())
    return true


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of every record.

    Raises if a response's payload doesn't match its digest.
    """
    folder = run_dir(spark, "archive-index")
    texts = materialize(_texts(spark, path).mapInArrow(_proposals, TEXTS), f"{folder}/texts")
    # Texts follow one another without gaps, so a split's first begins where those of earlier splits end.
    sizes = texts.groupBy("file", "split").agg(F.sum("size").alias("size"))
    before = materialize(sizes.select("file", "split", (
        F.sum("size").over(Window.partitionBy("file").orderBy("split")) - F.col("size")).alias("before")), f"{folder}/splits")
    placed = texts.join(before, ["file", "split"]).withColumns({c: F.col(c) + F.col("before") for c in ("at", "next", "leaves")})
    proposals = placed.where("next is not null").drop("before", "digest", "size")
    records = materialize(proposals.join(_entries(proposals, folder), ["file", "split"])
                          .groupBy("file", "split").applyInPandas(_walk, PROPOSALS), f"{folder}/records")
    names = [x.split()[0] for x in FIELDS.split(", ")]
    whole, parted = records.where("whole").select(names), records.where("not whole")
    if parted.isEmpty():
        return whole
    pieces = materialize(_pieces(placed, parted), f"{folder}/pieces")
    return whole.union(_joined(_texts(spark, path), pieces).select(names))


def _pieces(texts: DataFrame, records: DataFrame, stretch: int = 1 << 20) -> DataFrame:
    """file, at, place, digest: the texts, by place and digest, that make up each record."""
    spans = records.select("file", "at", "next", F.explode(F.expr(f"sequence(at div {stretch}, next div {stretch})")).alias("stretch"))
    places = texts.select("file", F.col("at").alias("place"), "digest", F.expr(f"at div {stretch}").alias("stretch"))
    return places.join(spans, ["file", "stretch"]).where("place >= at and place < next").select("file", "at", "place", "digest")


def _joined(texts: DataFrame, pieces: DataFrame) -> DataFrame:
    """Records whose payload has opening lines in it, put together from their texts."""
    def parse(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in rows:
            found = [parse_record(MAGIC.join(x["value"] for x in sorted(parts, key=lambda x: x["place"])).encode())[1]
                     for parts in some["parts"]]
            found = [x for x in found if x]
            _check([x["page_id"] for x in found], [x["intact"] for x in found])
            yield pd.DataFrame(found, columns=[x.split()[0] for x in FIELDS.split(", ")]).astype({"refers_to": "Int64", "page_id": "Int64"})

    values = (texts.join(pieces.select("digest").distinct(), "digest", "left_semi")
              .groupBy("digest").agg(F.min("value").alias("value")))
    parts = pieces.join(values, "digest").groupBy("file", "at").agg(F.collect_list(F.struct("place", "value")).alias("parts"))
    return parts.select("parts").mapInPandas(parse, FIELDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as archives, read these back, and return what each record says."""
    path = run_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path)
