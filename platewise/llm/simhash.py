"""Group near-duplicate documents by 64-bit SimHash fingerprints of word shingles.

Two fingerprints link if at most three bits differ.  Cut into two halves, one
half then differs by at most one bit.  So each distinct half is indexed under 32
variants, each without one of its bits: halves that differ in one bit agree on
the variant without it.  Fingerprints with equal or such close halves are
compared, and linked groups are joined into components.

Only distinct fingerprints take part; copies share one.  Near copies of one
text can crowd a half, so a crowded group is cut again, by variants of the
quarters of the other half, after which at most 2^18 fingerprints can meet.  A
group yields a spanning tree of links, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.llm.components import connected_components
from platewise.llm.support import slices, stored, table, with_columns

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
CROWDED = 16_384
ALL_BITS = (1 << 64) - 1
HASHES_AT_ONCE = 65_536


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text's shingles; zero for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(min(shingle_words, len(words)))), strict=False)
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(shingle), HASH_SEED) for shingle in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at:at + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``print`` of every row."""
    return with_columns(docs.select(F.col("doc_id").cast("long"), "text"), ["text"], "print long",
                        lambda: lambda texts: [[fingerprint(text, shingle_words) for text in texts]]).drop("text")


def spanning_links(prints: list[int], max_bits: int = MAX_BITS) -> Iterator[tuple[int, int]]:
    """Links that connect what lies within ``max_bits``, one fewer than there are members in each group."""
    if len(prints) == 2:
        if ((prints[0] ^ prints[1]) & ALL_BITS).bit_count() <= max_bits:
            yield prints[0], prints[1]
        return
    left = np.unique(np.array(prints, np.int64))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count((left ^ one).view(np.uint64)) <= max_bits
            if near.any():
                reached.extend(left[near])
                yield from ((int(one), int(other)) for other in left[near])
                left = left[~near]


def _without_bit(number: Column, bit: Column) -> Column:
    return number.bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(1).cast("long"), bit)))


def _part(start: int, bits: int) -> Column:
    return F.shiftrightunsigned("print", start).bitwiseAND(F.lit((1 << bits) - 1).cast("long"))


def _quarter_variants(start: int) -> Column:
    """Variants of a quarter of a fingerprint, each without one of its 16 bits."""
    return F.transform(F.sequence(F.lit(0), F.lit(15)), lambda bit: F.struct(
        F.lit(start).alias("at"), bit.alias("bit"), _without_bit(_part(start, 16), bit).alias("rest")))


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that connect all distinct ``print`` values within ``max_bits`` (3 at most) of each other."""
    if max_bits > 3:
        raise ValueError("two halves find differences of up to 3 bits")
    members = prints.select("print", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), _part(0, 32).alias("half")),
        F.struct(F.lit(32).alias("side"), _part(32, 32).alias("half")))).alias("h")).select("print", "h.side", "h.half")
    halves = stored(members.groupBy("side", "half").agg(F.count("*").alias("members")), "fingerprint-halves")

    # A variant has at most two halves: with and without the bit that it lacks.
    variants = halves.select("side", "half", F.explode(F.sequence(F.lit(0), F.lit(31))).alias("bit"))
    is_set = F.call_function("shiftright", F.col("half"), F.col("bit")).bitwiseAND(F.lit(1).cast("long"))
    close = (variants.groupBy("side", "bit", _without_bit(F.col("half"), F.col("bit")).alias("rest"))
             .agg(F.min(is_set).alias("least"), F.max(is_set).alias("most")).where("least < most"))
    both = F.array(F.col("rest"), F.col("rest") + F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit")))
    groups = close.select("side", "bit", "rest", F.explode(both).alias("half")).join(halves, ["side", "half"]).union(
        halves.where("members > 1").select("side", "half", F.lit(-1), F.col("half"), "members"))
    size = F.sum("members").over(Window.partitionBy("side", "bit", "rest"))
    groups = stored(groups.select("side", "half", "bit", "rest", size.alias("size")), "close-halves")

    near = members.join(groups, ["side", "half"])
    other_quarters = F.when(F.col("side") == 0, F.concat(_quarter_variants(32), _quarter_variants(48))).otherwise(
        F.concat(_quarter_variants(0), _quarter_variants(16)))
    whole = F.array(F.struct(F.lit(-1).alias("at"), F.lit(-1).alias("bit"), F.lit(0).cast("long").alias("rest")))
    together = near.select("side", "bit", "rest", "print", F.explode(
        F.when(F.col("size") > crowded, other_quarters).otherwise(whole)).alias("quarter")).groupBy(
        "side", "bit", "rest", "quarter").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (lists,) in slices(batches):
            links = [pair for found in lists for pair in spanning_links(found, max_bits)]
            yield pa.RecordBatch.from_arrays([pa.array([pair[k] for pair in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return together.select("prints").mapInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          crowded: int = CROWDED) -> DataFrame:
    """``doc_id``, ``print``, ``component_id`` and ``first_print`` of every row with a ``text``.

    ``component_id`` is the smallest doc_id among all documents that links lead
    to, the document itself included; it is null only if all of them are null.
    ``first_print`` is the fingerprint of the document with that doc_id.
    Null and empty texts have fingerprint zero and link like any other.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    linked = connected_components(link_fingerprints(distinct, max_bits, crowded)).toDF("print", "component")
    classes = distinct.join(linked, "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    smallest = classes.groupBy("component").agg(
        F.min(F.struct(F.col("first").isNull().alias("unnamed"), "first", "print")).alias("least"))
    lookup = stored(classes.select("print", "component").join(smallest, "component").select(
        "print", F.col("least.first").alias("component_id"), F.col("least.print").alias("first_print")), "fingerprint-components")
    return prints.join(lookup, "print").select("doc_id", "print", "component_id", "first_print")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest ``doc_id`` of each near-duplicate group, with its columns as they came.

    A null doc_id loses to any other.  Rows whose doc_id is null or repeated are
    told apart by their fingerprints, so different texts with one doc_id stay.
    """
    columns = docs.columns
    groups = stored(near_duplicate_groups(docs, shingle_words, max_bits), "near-duplicate-groups")
    # Columns travel under names of their own, so they cannot clash with those added here.
    own = [f"in_{place}" for place in range(len(columns))]
    docs = docs.select("doc_id", "text", *(docs[name].alias(mine) for name, mine in zip(columns, own, strict=True)))
    stays = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("print") == F.col("first_print"))
    dropped = groups.where(F.col("doc_id").isNotNull() & ~stays).select("doc_id").distinct()
    repeated = stored(groups.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"),
                      "repeated-documents")
    named = docs.where("doc_id IS NOT NULL")
    single = named.join(dropped, "doc_id", "left_anti").join(repeated, "doc_id", "left_anti").select(own)
    unclear = with_columns(named.join(repeated, "doc_id", "left_semi").select(docs.columns).union(docs.where("doc_id IS NULL")),
                           ["text"], "row_print long", lambda: lambda texts: [[fingerprint(text, shingle_words) for text in texts]])
    first = groups.where(stays).select(F.col("doc_id").alias("first_id"), "first_print")
    found = unclear.join(first, (F.col("row_print") == F.col("first_print")) & F.col("doc_id").eqNullSafe(F.col("first_id")),
                         "left_semi")
    return single.union(found.dropDuplicates(["doc_id", "row_print"]).select(own)).toDF(*columns)


def near_duplicates_job(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group per document."""
    groups = near_duplicate_groups(table(spark, base, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
