"""Exact de-duplication through an extendible-hash index on shared files.

The index directory maps leading hash bits to buckets: it starts with as many
bits as the number of hashes asks for, and doubles (takes one more bit) where
a bucket holds too many, until every bucket fits.  Each task owns some
buckets, gets all texts whose hashes fall into them, and forms the groups:
texts with one hash make a chain, whose bytes are compared.  What the tasks
find is written as files in hash order.

Texts with very many copies are combined on their whole bytes before they are dealt
out, so a text that makes up a third of all rows costs one row per task.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregate.llm.texts import SPACE, stored, text_or_empty

BUCKET_ENTRIES = 2_000
MOST_BUCKETS = 100_000  # about; every task holds the directory
MANY_COPIES = 1_000
MAX_DEPTH = 40


def _prefix(depth: int) -> Column:
    """The first ``depth`` bits of the hash as a number."""
    return F.shiftrightunsigned("hash", 64 - depth)


def build_directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Buckets of an extendible-hash index: ``(depth, prefix, entries)``, none above ``bucket_entries`` if bits allow.

    Every hash belongs to exactly one bucket, the one whose ``prefix`` equals
    its first ``depth`` bits.  Buckets without entries are left out.
    """
    total = entries.count()
    depth = max(1, math.ceil(math.log2(max(1, total / bucket_entries))) if total else 1)
    counts = entries.groupBy(_prefix(depth).alias("prefix")).agg(F.count(F.lit(1)).alias("entries"))
    directory = counts.select(F.lit(depth).alias("depth"), "prefix", "entries").checkpoint()
    while depth < MAX_DEPTH:
        full = directory.where((F.col("depth") == depth) & (F.col("entries") > bucket_entries))
        if full.isEmpty():
            break
        kept = directory.where((F.col("depth") < depth) | (F.col("entries") <= bucket_entries))
        overfull = entries.withColumn("prefix", _prefix(depth)).join(full.select("prefix"), "prefix", "left_semi")
        depth += 1
        halves = overfull.groupBy(_prefix(depth).alias("prefix")).agg(F.count(F.lit(1)).alias("entries"))
        directory = kept.unionByName(halves.select(F.lit(depth).alias("depth"), "prefix", "entries")).checkpoint()
    return directory


def in_buckets(entries: DataFrame, directory: DataFrame) -> DataFrame:
    """Add ``bucket``, the first hash of the bucket that each entry falls into, and bring each bucket into one task."""
    least = directory.agg(F.min("depth")).first()[0] or 1
    buckets = directory.select(
        "depth", "prefix", F.expr(f"shiftrightunsigned(prefix, depth - {least})").alias("_short"),
        F.expr("shiftleft(prefix, 64 - depth)").alias("bucket"))
    found = entries.withColumn("_short", _prefix(least)).join(F.broadcast(buckets), "_short").where(
        "shiftrightunsigned(hash, 64 - depth) = prefix")
    partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return found.select("bucket", *entries.columns).repartition(partitions, "bucket")


def exact_duplicates(docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES, hash_bits: int = 64,
                     many_copies: int = MANY_COPIES) -> DataFrame:
    """Group documents whose texts are equal once ASCII white space is deleted.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` with one row
    per input row.  Of equal texts, the row with the most code points in its
    original text stays, then the one with the smallest ``doc_id``.

    A null text counts as empty, and all empty texts are equal.  A null
    ``doc_id`` sorts before all others.  Repeated rows that are the same in
    every respect count each in ``group_size`` and are kept or dropped alike.
    An empty table gives no rows; other columns are ignored.  ``hash_bits``
    below 64 shortens the hash, which only makes chains longer.
    """
    bare = F.regexp_replace(text_or_empty(), SPACE + "+", "")
    rows = docs.select("doc_id", F.length(text_or_empty()).alias("points"), bare.alias("bare")).select(
        "doc_id", "points", "bare", F.expr(f"shiftleft(xxhash64(bare), {64 - hash_bits})").alias("hash"))
    hashes = stored(rows.groupBy("hash").agg(F.count(F.lit(1)).alias("copies")), "text-hashes")
    total = hashes.count()
    directory = build_directory(hashes, max(bucket_entries, total // MOST_BUCKETS))
    most = max(many_copies, rows.count() // MOST_BUCKETS)
    common = F.broadcast(hashes.where(F.col("copies") > most).select("hash"))  # at most MOST_BUCKETS
    row = F.struct((-F.col("points")).alias("shorter"), "doc_id")
    entries = rows.join(common, "hash", "left_anti").select("hash", "bare", row.alias("best"), F.lit(1).cast("long").alias("group_size")).unionByName(
        rows.join(common, "hash", "left_semi").groupBy("hash", "bare").agg(F.min(row).alias("best"), F.count(F.lit(1)).alias("group_size")))
    digest = F.unhex(F.sha2("bare", 256)).alias("digest")
    groups = in_buckets(entries, directory).groupBy("bucket", "hash", "bare").agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size"))
    index = stored(groups.sortWithinPartitions("bucket", "hash").select("bucket", "hash", digest, "best", "group_size"), "exact-index")

    copied = index.where("group_size > 1").select("hash", "digest", F.col("best.doc_id").alias("keep_id"),
                                                  F.col("best.shorter").alias("shorter"), "group_size")
    joined = rows.select("doc_id", "points", "hash", digest).join(copied, ["hash", "digest"], "left")
    alone = F.col("group_size").isNull()
    return joined.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("points") == -F.col("shorter")))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
