"""Merkle manifest of a dataset: one root that changes with any row, and a path from each row to it.

A leaf's place among the rows of its group comes from a bitmap of ids, not
from sorting: 64 ids share one word of bits, words that no id falls into are
not stored, and a directory of counts says how many rows stand before each
word.  A row's place is then its word's count plus the bits set before its
own.  Nodes are reduced level by level in arrays of as many slots as a node
has children, keyed by group and place, so no task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregate.functions.ordering import with_position
from faregate.llm.texts import stored

ARITY = 16
_FAN_BITS = 10  # words or directory entries under one entry of the directory's next level
_NULL_WORD = -(1 << 58)  # below the word of every id
_BEFORE = "bit_count(bits & ~shiftleft(-1L, bit))"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of values in hex; each value is led by its length in bytes, and null is a dash."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))
                             for text in texts]), 256)


def _directory(words: DataFrame) -> DataFrame:
    """Add ``before`` and ``slots``, the rows before each word and in its whole group, by a tree of counts.

    Each level sums up to 1,024 entries of the level below it, so no window
    holds more rows than that, however many words a group has.
    """
    levels = [words.select("group", F.col("word").alias("place"), "rows")]
    while True:
        least, most = levels[-1].agg(F.min("place"), F.max("place")).first()
        if least is None or most - least < 1 << _FAN_BITS:
            break
        levels.append(levels[-1].groupBy("group", F.shiftright("place", _FAN_BITS).alias("place")).agg(F.sum("rows").alias("rows")))
    earlier = F.coalesce(F.sum("rows").over(Window.partitionBy("group", "parent").orderBy("place")
                                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    whole = F.sum("rows").over(Window.partitionBy("group"))
    counted = levels.pop().withColumn("parent", F.lit(0)).select("group", "place", earlier.alias("before"), whole.alias("slots"))
    while levels:
        above = counted.select("group", F.col("place").alias("parent"), F.col("before").alias("base"), "slots")
        counted = levels.pop().withColumn("parent", F.shiftright("place", _FAN_BITS)).withColumn("earlier", earlier).join(
            above, ["group", "parent"]).select("group", "place", (F.col("base") + F.col("earlier")).alias("before"), "slots")
    return words.join(counted.withColumnRenamed("place", "word"), ["group", "word"])


def with_slots(rows: DataFrame) -> DataFrame:
    """Add ``slot`` and ``slots`` to rows ``group, id, digest, ...``: the place by ``id`` in the group, and the group's size.

    Null ids stand first.  Rows that share an id stand in the order of their digests.
    """
    placed = rows.withColumns({"word": F.coalesce(F.shiftright("id", 6), F.lit(_NULL_WORD)),
                               "bit": F.coalesce(F.col("id").bitwiseAND(F.lit(63)), F.lit(0)).cast("int")})
    words = placed.groupBy("group", "word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"), F.count(F.lit(1)).alias("rows"))
    directory = stored(_directory(stored(words, "id-bitmaps")), "rank-directory")
    crowded = F.col("rows") > F.bit_count("bits")
    names = [*rows.columns, "slot", "slots"]
    found = placed.join(directory.where(~crowded), ["group", "word"]).withColumn("slot", F.col("before") + F.expr(_BEFORE)).select(names)
    repeated = directory.where(crowded)
    if repeated.isEmpty():
        return found
    # Bits cannot tell rows with one id apart, so the rows of these words are numbered.
    numbered = with_position(placed.join(repeated, ["group", "word"]), [F.col("id").asc_nulls_first(), F.col("digest")], ["group", "word"])
    return found.unionByName(numbered.withColumn("slot", F.col("before") + F.col("position") - 1).select(names))


def _joined_digests(members: Column | str) -> Column:
    return F.array_join(F.transform(members, lambda member: member["digest"]), "")


def _reduce(leaves: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """Runs of neighbouring nodes at each level, and the node ``group, digest`` that each group comes down to.

    ``leaves`` has ``group, slot, slots, digest, row``.  A run holds its nodes in order in ``members``.
    """
    levels, tops, nodes = [], [], leaves
    while True:
        member = F.struct("slot", "digest", "row") if not levels else F.struct("slot", "digest")
        runs = nodes.groupBy("group", F.expr(f"slot div {arity}").alias("run")).agg(
            F.max("slots").alias("slots"), F.array_sort(F.collect_list(member)).alias("members"))
        levels.append(stored(runs, "merkle-level"))
        digest = F.when(F.col("slots") == 1, F.col("members")[0]["digest"]).otherwise(F.sha2(_joined_digests("members"), 256))
        above = levels[-1].select("group", F.col("run").alias("slot"), F.ceil(F.col("slots") / arity).alias("slots"), digest.alias("digest"))
        tops.append(above.where("slots = 1").select("group", "digest", F.lit(len(levels)).alias("level")))
        nodes = above.where("slots > 1")
        if nodes.isEmpty():
            return levels, reduce(DataFrame.union, tops)


def _paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves' ``row`` and ``digest`` with their ``path``: at each level the digests before and after the node.

    ``tops`` has ``group, level, above``; ``above`` is a struct whose field ``path`` leads on from the group's top node.
    """
    reached = None
    for level in range(len(levels), 0, -1):
        here = tops.where(F.col("level") == level).select("group", F.lit(0).cast("long").alias("run"), "above")
        reached = here if reached is None else reached.unionByName(here)

        def sides(member: Column, at: Column) -> Column:
            before, after = F.slice("members", F.lit(1), at), F.slice("members", at + 2, F.size("members"))
            return F.struct(member.alias("member"), F.struct(_joined_digests(before).alias("before"),
                                                             _joined_digests(after).alias("after")).alias("side"))
        nodes = levels[level - 1].join(reached, ["group", "run"]).select(
            "group", "slots", "above", F.explode(F.transform("members", sides)).alias("node"))
        path = F.when(F.col("slots") > 1, F.concat(F.array("node.side"), "above.path")).otherwise(F.col("above.path"))
        above = F.col("above").withField("path", path)
        if level == 1:
            return nodes.select("node.member.row", "node.member.digest", above.alias("above"))
        reached = nodes.select("group", F.col("node.member.slot").alias("run"), above.alias("above"))
    raise ValueError("no levels")


def dataset_manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), key: str = "doc_id",
                     group: str = "source", extra: Mapping[str, Column] | None = None, arity: int = ARITY) -> DataFrame:
    """Merkle tree over all rows: ``key, group, leaf, subroot, root, path`` and the ``extra`` columns, one row per input row.

    ``leaf`` digests the given ``columns`` (see :func:`row_digest`).  The
    leaves of each group, in the order of the integer ``key``, are reduced
    ``arity`` neighbours at a time to ``subroot``; these, in the order of
    their groups' names by bytes, to ``root``.  ``path`` lists from the
    leaf upwards the joined digests that stand before and after the node
    among its neighbours, which is all that :func:`folded_root` needs.
    ``extra`` are expressions over the input, worked out in the same pass.

    A null group is one of its own and stands first, as does a null key in
    its group.  Rows with the same key are leaves of their own, ordered by
    digest.  An empty text differs from a null one.  An empty table has no
    rows and no root.  Columns that are not named are ignored.
    """
    row = F.struct(F.col(key).alias("key"), F.col(group).alias("group"), *[c.alias(f"extra_{i}") for i, c in enumerate((extra or {}).values())])
    name = F.col(group).cast("string")
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("group"), F.col(key).cast("long").alias("id"),
                         row_digest(*map(F.col, columns)).alias("digest"), row.alias("row"))
    levels, subroots = _reduce(with_slots(leaves).drop("id"), arity)
    subroots = stored(subroots, "subroots")
    named = with_position(subroots.select("group", "digest", "level"), [F.col("group")])
    groups = named.select(F.lit("").alias("group"), (F.col("position") - 1).alias("slot"), F.lit(subroots.count()).alias("slots"), "digest",
                          F.struct("group", "level").alias("row"))
    top_levels, root = _reduce(groups, arity)
    no_path = F.array().cast("array<struct<before:string,after:string>>")
    root = root.select("group", "level", F.struct(F.col("digest").alias("root"), no_path.alias("path")).alias("above"))
    tops = _paths(top_levels, root).select("row.group", "row.level", F.struct(
        F.col("digest").alias("subroot"), "above.root", "above.path").alias("above"))
    return _paths(levels, stored(tops, "group-paths")).select(
        F.col("row.key").alias(key), F.col("row.group").alias(group), F.col("digest").alias("leaf"), "above.subroot", "above.root", "above.path",
        *[F.col(f"row.extra_{i}").alias(name) for i, name in enumerate(extra or {})])


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf gives with the digests of its path; it equals the manifest's root if the row is unchanged."""
    return F.aggregate(path, leaf, lambda node, side: F.sha2(F.concat(side["before"], node, side["after"]), 256))
