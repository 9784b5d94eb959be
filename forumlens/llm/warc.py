"""Web pages written to WARC archives and read back.

The reader splits archives at the version line that starts every record, so one
large file is read by many tasks. A payload may hold that line too. Each
candidate therefore names the offset where its successor must start, and only
candidates that the chain from the start of the file reaches are records. The
chain is followed by pointer jumping over runs of candidates that link up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.llm.storage import stored

#: The line that starts a record.
VERSION_LINE = "WARC/1.1\r\n"
#: Digits of Spark's base-32 numbers, and the letters that stand for them in digests.
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of ``payload`` in upper-case base 32."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*groups), _DIGITS, _LETTERS)


def write_warc(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
               records_per_file: int = 100_000) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives in ``folder``.

    Among equal payloads of at least ``least_bytes`` bytes the one with the
    largest page id is stored, and the others are ``revisit`` records that refer
    to it. A null html is an empty payload and a null url an empty address. Rows
    without a page id are left out. Rows that repeat a page id each have a record;
    with unequal payloads, the digest tells which of them a revisit refers to.
    """
    pages = (pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"),
                          F.coalesce("html", F.lit("")).alias("html")).where("page_id is not null"))
    digests = pages.select("page_id", F.octet_length("html").alias("size"), payload_digest(F.col("html")).alias("digest"))
    # Stored first, so that Spark can split the join where very many pages are equal.
    repeated = stored(digests.groupBy("digest").agg(F.max("page_id").alias("target"), F.count("*").alias("copies"))
                      .where("copies > 1").select("digest", "target"), "repeated")
    # Stored first: where its size allows, it is then broadcast and the pages are not shuffled.
    revisits = stored(digests.where(F.col("size") >= least_bytes).join(repeated, "digest").where("page_id < target")
                      .select("page_id", "digest", "target").distinct(), "revisits")
    rows = pages.withColumn("digest", payload_digest(F.col("html"))).join(revisits, ["page_id", "digest"], "left")
    response = F.col("target").isNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html"), F.lit("\r\n\r\n"))
    block = F.when(response, F.concat(http, "html")).otherwise(http)
    lines = F.concat(
        F.lit(VERSION_LINE + "WARC-Type: "), F.when(response, "response").otherwise("revisit"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.col("page_id"), F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        F.regexp_replace(F.regexp_replace("url", r"[\x00-\x1F]", " "), "WARC/", "WARC%2F"),
        F.when(response, "").otherwise(F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"),
            F.col("target"), F.lit(">"))),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\nContent-Type: application/http; msgtype=response"),
        F.lit("\r\nContent-Length: "), F.octet_length(block), F.lit("\r\n\r\n"), block, F.lit("\r\n"))
    # Each row ends with the writer's own line end, which completes the blank lines after a record.
    rows.select(lines.alias("value")).write.option("lineSep", "\r\n").option("maxRecordsPerFile", records_per_file).text(folder)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (page id or
    null), ``payload_digest`` (as the record's header states it), ``payload``
    (null for revisits) and ``payload_bytes`` (for revisits as the HTTP header
    states it). Text that only looks like a record is part of the
    payload around it. A record that the end of its file cuts off is left out.
    """
    pieces = stored(_pieces(spark, folder), "pieces")
    place = ["file", "block", "at"]
    found = stored(pieces.select(*place, "size", F.octet_length("text").alias("bytes")).join(_reachable(pieces), place), "found")
    # Nearly every piece is a whole record. Leaving out the few others spares the payloads a shuffle.
    others = stored(pieces.select(place).join(found.where("bytes >= size"), place, "left_anti"), "others")
    whole = pieces.join(others, place, "left_anti").select("text", "size")
    broken = found.where("bytes < size")
    # Payloads that hold the version line: collect their pieces by the megabytes of the file they span.
    megabyte = F.lit(1 << 20)
    spans = broken.select("file", "start", "next", F.explode(F.sequence(
        F.floor(F.col("start") / megabyte), F.floor(F.col("next") / megabyte))).alias("area"))
    offsets = pieces.join(others, place).join(_block_starts(pieces), ["file", "block"]).withColumn("offset", F.col("first") + F.col("at"))
    rest = (offsets.select("file", "offset", "text", F.floor(F.col("offset") / megabyte).alias("area"))
            .join(spans, ["file", "area"]).where("offset >= start and offset < next")
            .groupBy("file", "start").agg(F.sort_array(F.collect_list(F.struct("offset", "text"))).alias("parts"))
            .select("file", "start", F.array_join(F.transform("parts", lambda p: p["text"]), VERSION_LINE).alias("text")))
    joined = rest.join(broken.select("file", "start", "size"), ["file", "start"]).select("text", "size")
    return _parsed(whole.unionByName(joined))


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """What lies between version lines, with its place relative to the part of the file that a task reads."""
    source = spark.read.option("lineSep", VERSION_LINE).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("text"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, reached = None, 0
        for batch in batches:
            sizes = pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64) + len(VERSION_LINE)
            at = np.empty(len(sizes), np.int64)
            for i, key in enumerate(zip(batch.column("file").to_pylist(), batch.column("block").to_pylist())):
                if key != part:
                    part, reached = key, 0
                at[i] = reached
                reached += sizes[i]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at)], ["file", "block", "text", "at"])

    placed = source.mapInArrow(place, "file string, block long, text string, at long")
    head = F.substring_index("text", "\r\n\r\n", 1)
    length = F.regexp_extract(head, r"(?i)\r\nContent-Length: *(\d{1,18})(?:\r\n|$)", 1)
    return placed.withColumn("bytes", F.octet_length("text").cast("long")).withColumn(
        "size", F.when(length != "", F.octet_length(head) + 4 + length.cast("long")))


def _block_starts(pieces: DataFrame) -> DataFrame:
    """Offset in the file of the first piece of every part."""
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return (pieces.groupBy("file", "block").agg(F.sum(F.col("bytes") + len(VERSION_LINE)).alias("total"))
            .select("file", "block", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first")))


def _reachable(pieces: DataFrame) -> DataFrame:
    """The pieces that start a record: ``file, block, at`` with the record's ``start`` and ``next`` offsets."""
    slim = pieces.select("file", "block", "at", "bytes", "size").join(_block_starts(pieces), ["file", "block"])
    # The piece before the first version line is no candidate; every other one may start a record.
    start = F.col("first") + F.col("at")
    candidates = slim.where(start > 0).select(
        "file", "block", "at", start.alias("start"), (start + F.col("size") + 4 + len(VERSION_LINE)).alias("next"))
    in_file = Window.partitionBy("file").orderBy("start")
    breaks = F.when(F.lag("next").over(in_file) == F.col("start"), 0).otherwise(1)
    candidates = stored(candidates.withColumn("break", breaks).withColumn("run", F.sum("break").over(in_file)), "candidates")
    # From any of its members a run leads to one exit, the successor of its last member.
    exits = candidates.groupBy("file", "run").agg(F.max_by("next", "start").alias("start"))
    jumps = stored(exits.join(candidates.select("file", "start", F.col("run").alias("to")), ["file", "start"])
                   .select("file", "run", "to", F.col("start").alias("entry")), "jumps")
    reached = candidates.where(F.col("start") == len(VERSION_LINE)).select("file", "run", F.col("start").alias("entry"))
    while jumps.head(1):
        further = reached.select("file", "run").join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"), "entry")
        reached = stored(reached.union(further), "reached")
        second = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("beyond"), F.col("entry").alias("last"))
        jumps = stored(jumps.join(second, ["file", "to"]).select("file", "run", F.col("beyond").alias("to"), F.col("last").alias("entry")), "jumps")
    return (candidates.join(reached, ["file", "run"]).where("start >= entry and next is not null")
            .select("file", "block", "at", "start", "next"))


def _parsed(records: DataFrame) -> DataFrame:
    """Header fields and payload of complete records."""
    head = F.substring_index("text", "\r\n\r\n", 1)

    def field(name: str, value: str = r"([^\r]*)") -> Column:
        return F.regexp_extract(head, rf"(?i)(?:^|\r\n){name}: *{value}", 1)

    refers_to = field("WARC-Refers-To", r"<urn:page:(-?\d+)>")
    # The first blank line ends the record's header, the next one the HTTP header, the last one the record.
    block = F.expr("substr(text, instr(text, '\r\n\r\n') + 4, length(text) - instr(text, '\r\n\r\n') - 7)")
    payload = F.when(field("WARC-Type") == "response", F.expr("substr(http, instr(http, '\r\n\r\n') + 4)"))
    stated = F.regexp_extract(F.substring_index("http", "\r\n\r\n", 1), r"(?i)\r\nContent-Length: *(\d{1,18})", 1)
    return records.where(F.octet_length("text") >= F.col("size")).withColumn("http", block).select(
        field("WARC-Record-ID", r"<urn:page:(-?\d+)>").cast("long").alias("page_id"), field("WARC-Target-URI").alias("url"),
        field("WARC-Type").alias("record_type"), F.when(refers_to != "", refers_to.cast("long")).alias("refers_to"),
        field("WARC-Payload-Digest", r"sha1:(\w+)").alias("payload_digest"),
        payload.alias("payload"), F.coalesce(F.octet_length(payload).cast("long"), F.nullif(stated, F.lit("")).cast("long")).alias("payload_bytes"))
