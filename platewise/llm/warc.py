"""Write crawled pages as WARC archives and read archives back.

Archives are written and read with Spark's text source, so they can lie in any
store that Spark reaches, and large files are read in parallel blocks.  Reading
splits a file wherever a record could start.  A payload may hold the same
magic, so every candidate names its successor, from the length that it
declares, and only those count that the chain from the start of the file
reaches.  Within a block one task follows the chain; between blocks pointers
jump twice as far in each round.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.llm.support import stored, table
from platewise.session import work_path

MAGIC = "WARC/1."
LINE, BREAK = "\r\n", "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHAIN = "file string, block long, place long, start long, owner long"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a payload as 32 upper-case base32 characters."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write one record per row of page_id, url and html; a null html is an empty payload.

    Of the pages with one payload of at least ``min_revisit_bytes``, that with
    the smallest page_id is stored as a response; the others become revisits of
    it, without the payload.  Rows that repeat the smallest page_id are
    responses too, and so are pages without an id if all those with their
    payload have none.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"),
                         base32_sha1(payload.cast("binary")).alias("digest"))
    shared = (pages.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))
    pages = pages.join(stored(shared, "shared-payloads"), "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))

    def record_id(page_id: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("none")), F.lit(">"))

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(BREAK))
    body = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", record_id("page_id")),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Refers-To", F.when(revisit, record_id("first"))),
        ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(body).cast("string")),
    ]
    header = F.concat_ws(LINE, F.lit(f"{MAGIC}1"), *(F.concat(F.lit(f"{name}: "), value) for name, value in fields))
    pages.select(F.concat(header, F.lit(BREAK), body)).write.text(path, lineSep=BREAK)


def _field(name: str) -> Column:
    """A header field's value; null if the record lacks it."""
    value = F.regexp_extract("header", rf"(?i)(?:^|\n){name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def _pieces(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Files split wherever a record could start, and for each piece its first byte and where its successor would start."""
    read = spark.read.text(path, lineSep=f"\n{MAGIC}").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), "value")
    read = stored(read, "archive-pieces")
    cut = len(MAGIC) + 1
    sizes = read.groupBy("file", "block").agg(F.sum(F.octet_length("value") + cut).alias("bytes"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file", "block", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("offset"))
    before = Window.partitionBy("file", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    # The first record of a file has its magic inside the piece; all others lost it to the split.
    header = F.substring_index("value", BREAK, 1)
    narrow = read.select("file", "block", "place", F.octet_length("value").alias("bytes"), header.alias("header"))
    narrow = narrow.withColumn("header", F.when(F.octet_length("header") < F.col("bytes"), F.col("header")))
    placed = narrow.join(offsets, ["file", "block"]).withColumn(
        "start", F.col("offset") + F.coalesce(F.sum(F.col("bytes") + cut).over(before), F.lit(0)))
    first = F.col("start") == 0
    is_record = F.col("header").rlike(r"^(WARC/1\.)?\d\r\n") & (F.col("header").startswith(MAGIC) == first)
    end = F.col("start") + F.octet_length("header") + len(BREAK) + _field("Content-Length").try_cast("long") + len(BREAK)
    chain = placed.select("file", "block", "place", F.when(first, 0).otherwise(F.col("start") - len(MAGIC)).alias("start"),
                          F.when(is_record, end).alias("next"))
    return read, stored(chain, "record-candidates")


def _exits(rows: pa.Table) -> pa.Table:
    """For every candidate of a block, the first byte beyond the block that its chain leads to."""
    rows = rows.sort_by("start")
    starts, exits = rows["start"].to_numpy(), rows["next"].to_numpy().astype(np.int64)
    inner = np.searchsorted(starts, exits)
    for at in range(len(starts) - 1, -1, -1):
        if inner[at] < len(starts) and starts[inner[at]] == exits[at]:
            exits[at] = exits[inner[at]]
    return pa.table({"file": rows["file"], "start": rows["start"], "next": exits})


def _owners(rows: pa.Table) -> pa.Table:
    """Follow the chain from where it enters a block; each piece belongs to the last record that starts before it."""
    rows = rows.sort_by("start")
    starts, follows = rows["start"].to_pylist(), rows["next"].to_pylist()
    entry = next((start for start, entered in zip(starts, rows["entered"].to_pylist(), strict=True) if entered), None)
    owner, owners = None, []
    for start, follow in zip(starts, follows, strict=True):
        if start == entry:
            owner, entry = start, follow
        owners.append(owner)
    return rows.select(["file", "block", "place", "start"]).append_column("owner", pa.array(owners, pa.int64()))


def verify_chain(candidates: DataFrame) -> DataFrame:
    """The record that each piece belongs to, by the byte where it starts; null before the first record of a file.

    ``candidates`` has file, block, place, start and next, the byte where the
    next record would start (null if the piece cannot start a record).
    """
    jumps = stored(candidates.where("next IS NOT NULL").groupBy("file", "block").applyInArrow(
        _exits, "file string, start long, next long"), "block-exits")
    reached = jumps.where("start = 0").select("file", "start")
    count, before = reached.count(), 0
    while count > before:
        further = reached.join(jumps, ["file", "start"]).select("file", F.col("next").alias("start"))
        known = candidates.where("next IS NOT NULL").select("file", "start")
        reached = stored(reached.union(further.join(known, ["file", "start"], "left_semi")).distinct(), "reached-blocks")
        farther = jumps.select("file", "start", F.col("next").alias("middle")).join(
            jumps.select("file", F.col("start").alias("middle"), "next"), ["file", "middle"])
        jumps = stored(farther.select("file", "start", "next"), "block-exits")
        count, before = reached.count(), count
    entered = candidates.join(reached.withColumn("entered", F.lit(True)), ["file", "start"], "left")
    owned = stored(entered.groupBy("file", "block").applyInArrow(_owners, CHAIN), "piece-owners")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = owned.groupBy("file", "block").agg(F.max("owner").alias("last")).select(
        "file", "block", F.max("last").over(earlier).alias("carried"))
    return owned.join(carried, ["file", "block"]).select(
        "file", "block", "place", "start", F.coalesce("owner", "carried").alias("owner"))


def _parsed(records: DataFrame, keep: Callable[[Column], Column]) -> DataFrame:
    """Replace the text of records in ``value`` by their header fields and what ``keep`` makes of the payload."""
    others = [name for name in records.columns if name != "value"]
    length = _field("Content-Length").try_cast("int")
    http = F.octet_length(F.substring_index(F.col("body").cast("string"), BREAK, 1)) + len(BREAK)
    kind = _field("WARC-Type")
    return (records.withColumn("header", F.substring_index(F.col("value").cast("string"), BREAK, 1))
            .withColumn("body", F.substring("value", F.octet_length("header") + len(BREAK) + 1, length))
            .select(*others, kind.alias("record_type"), _field("WARC-Record-ID").alias("record_id"),
                    _field("WARC-Target-URI").alias("target_uri"), _field("WARC-Refers-To").alias("refers_to"),
                    F.regexp_replace(_field("WARC-Payload-Digest"), "^sha1:", "").alias("digest"),
                    keep(F.when(kind != "revisit", F.substring("body", http + 1, length))).alias("payload")))


def read_archives(spark: SparkSession, path: str, keep: Callable[[Column], Column] = lambda payload: payload) -> DataFrame:
    """Records of all archives below a path: file, offset, record_type, record_id, target_uri, refers_to, digest, payload.

    The payload is what follows the HTTP header, null for a revisit.  ``keep``
    may turn it into something smaller, such as a digest, before records are
    shuffled.  Text that looks like a record but lies inside a payload stays
    part of it.  Archives must not be compressed; records behind a damaged one
    are not reached.
    """
    pieces, candidates = _pieces(spark, path)
    pieces = pieces.withColumn("value", F.col("value").cast("binary"))
    whole = F.count("*").over(Window.partitionBy("file", "owner")) == 1
    owners = verify_chain(candidates).where("owner IS NOT NULL").withColumn("whole", whole)
    owners = owners.select("file", "block", "place", "start", F.col("owner").alias("offset"), "whole")
    owners = stored(owners, "record-pieces")
    single = _parsed(pieces, keep).join(owners.where("whole").drop("start", "whole"), ["file", "block", "place"])

    parts = pieces.join(stored(owners.where("NOT whole"), "split-records"), ["file", "block", "place"])
    magic = F.lit(f"\n{MAGIC}".encode())
    joined = F.aggregate(F.array_sort(F.collect_list(F.struct("start", "value"))), F.lit(None).cast("binary"),
                         lambda text, part: F.coalesce(F.concat(text, magic, part["value"]), part["value"]))
    several = _parsed(parts.groupBy("file", "offset").agg(joined.alias("value")), keep)
    return single.select(several.columns).union(several)


def archive_round_trip_job(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages, read the archives back and report each page's payload; revisits are resolved to theirs."""
    path = work_path(spark, "archives")
    write_archives(table(spark, base, "pages"), path)
    page = r"<urn:page:(.*)>"
    records = read_archives(spark, path, lambda payload: F.struct(
        F.octet_length(payload).cast("long").alias("bytes"), base32_sha1(payload).alias("own_digest")))
    found = stored(records.select(
        F.regexp_extract("record_id", page, 1).try_cast("long").alias("page_id"), "payload.bytes", "payload.own_digest",
        "digest", "record_type", F.regexp_extract("refers_to", page, 1).try_cast("long").alias("refers_to")), "records")
    responses = stored(found.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("own_digest").alias("digest"),
        F.col("bytes").alias("payload_bytes")).distinct(), "responses")
    direct = found.where("record_type = 'response'").select(
        "page_id", F.col("bytes").alias("payload_bytes"), F.col("own_digest").alias("payload_digest"), "record_type", "refers_to")
    resolved = found.where("record_type = 'revisit'").join(responses, ["refers_to", "digest"], "left").select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")
    return direct.union(resolved)
