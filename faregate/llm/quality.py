"""Text quality by the perplexity of interpolated modified Kneser-Ney trigram models.

The models learn from every trusted document.  There are two, one for each
half of the trusted documents, and each document is scored by the one that
has not seen it.  Every document is scored whole, and each language gets its
own limit: a high quantile of the perplexity of its trusted documents.

A model is a table with a weight for each word, pair and triple that it has
seen.  The log probability of a text is a constant for each word plus the
weights of all words, pairs and triples in it: those of a seen triple make up
for the weights of the shorter ones that it stands above.  So scoring is a
join of the texts' n-grams with that table, both dealt out by the n-gram, and
a sum for each document.

All n-grams together take many times the disk of the texts.  So they are
worked off in parts, one after another: a part has the triples around some of
the words, and all that their weights depend on.  The texts are read again for
each part, and only a sum for each document stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from faregate.llm.texts import hash_words, stored, text_or_empty, turn
from faregate.plans.store import PassingFolder

QUANTILE = 0.998
START, END = b" ", b""  # no word equals them
PARTS = 8  # of the n-grams, worked off one after another
PART_CHARACTERS = 5_000_000  # fewer parts are made of texts that have less than this for each
BLOCK_WORDS = 1_000_000  # of texts whose n-grams are looked up together
SHARD_CHARACTERS = 25_000_000  # of all texts for each part of the n-grams, so that a part fits into a task
_NEW = 1 << 15  # marks the first document of an n-gram; a block has fewer documents
_SALTS = (0, 0x9E3779B97F4A7C15)  # keep the n-grams of the two models apart
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_START, _END = (np.uint64(xxhash.xxh64_intdigest(mark)) for mark in (START, END))


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete shuffle files when a write ends, not when the driver next collects its garbage."""
    before = spark.conf.get(_CLEAN_UP, None)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEAN_UP, before or "false")


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of the documents labelled with quality 1 and not as toxic."""
    return labels.where("quality = 1 AND coalesce(toxic, 0) = 0 AND doc_id IS NOT NULL").select("doc_id").distinct()


def half() -> Column:
    """Which half of the documents an id belongs to, 0 or 1."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int")


def text_hashes(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of Arrow batches with the hashes of the words of all texts, each with two marks before and one after it, and their number for each text."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            words, sizes = hash_words(part.column("text"))
            sizes = sizes + 3
            ends = np.cumsum(sizes)
            hashes, plain = np.full(ends[-1], _START), np.ones(ends[-1], bool)
            hashes[ends - 1] = _END
            plain[ends - 1] = plain[ends - sizes] = plain[ends - sizes + 1] = False
            hashes[plain] = words
            yield part, hashes, sizes


def _key(*words: str) -> Column:
    """The key of an n-gram from the hashes of its words, as ``text_keys`` works it out."""
    key = F.col(words[0])
    for place, word in enumerate(words[1:], 1):
        key = key.bitwiseXOR(F.shiftleft(word, 21 * place).bitwiseOR(F.shiftrightunsigned(word, 64 - 21 * place)))
    return key


def text_keys(hashes: np.ndarray, sizes: np.ndarray, part: int = 0, parts: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words, pairs and triples of the texts that can have weights in a part, and the number of the text each is in."""
    texts = np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes)
    here = hashes.view(np.int64) % parts == part
    # The first mark of a text is no word to score or to go on from.
    inside = texts[1:] == texts[:-1]
    one, two = inside & here[1:], inside & (here[1:] | here[:-1])
    three = (texts[2:] == texts[:-2]) & here[1:-1]
    return (np.concatenate([hashes[1:][one], hashes[:-1][two] ^ turn(hashes[1:][two], 21),
                            hashes[:-2][three] ^ turn(hashes[1:-1][three], 21) ^ turn(hashes[2:][three], 42)]),
            np.concatenate([texts[1:][one], texts[1:][two], texts[2:][three]]))


def _in_part(word: str, part: int, parts: int) -> Column:
    """Whether a word belongs to a part, as ``text_keys`` tells it.

    The number stands in an array, so that the code that Spark compiles is the same for all parts.
    """
    return F.array_contains(F.array(F.lit(part).cast("long")), F.pmod(word, F.lit(parts).cast("long")))


def _count_equal(held: list[np.ndarray]) -> pa.RecordBatch:
    """Three rows of hashes as ``a, b, c`` and how often each column of them occurs."""
    a, b, c = np.concatenate(held, axis=1)
    _, first, n = np.unique(a ^ turn(b, 21) ^ turn(c, 42), return_index=True, return_counts=True)
    return pa.record_batch([*(pa.array(word[first].view(np.int64)) for word in (a, b, c)), pa.array(n)], names=["a", "b", "c", "n"])


def trigram_counts(docs: DataFrame, model: int = 0, part: int = 0, parts: int = 1, dealt_by: tuple[str, str] = ("b", "c")) -> DataFrame:
    """``a, b, c, n``: how often three words, given by their hashes, follow each other in the texts, for one part of the words ``b``.

    Rows are dealt out by two of the words, so that grouping by these needs no other shuffle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for _, hashes, sizes in text_hashes(batches):
            hashes = hashes ^ np.uint64(_SALTS[model])
            inside = hashes[1:-1].view(np.int64) % parts == part
            ends = np.cumsum(sizes)[:-1]
            inside[ends - 1] = inside[ends - 2] = False  # these reach into the next text
            held.append(np.stack([hashes[:-2][inside], hashes[1:-1][inside], hashes[2:][inside]]))
            if sum(words.shape[1] for words in held) >= BLOCK_WORDS:
                yield _count_equal(held)
                held = []
        if held:
            yield _count_equal(held)
    found = docs.select("text").mapInArrow(run, "a long, b long, c long, n long")
    return found.repartition(*dealt_by).groupBy("a", "b", "c").agg(F.sum("n").alias("n"))


def trusted_texts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``text, half`` of the trusted documents."""
    return docs.select("doc_id", "text").join(trusted, "doc_id", "left_semi").select("text", half().alias("half"))


def training_counts(docs: DataFrame, trusted: DataFrame) -> list[DataFrame]:
    """The trigram counts of all trusted documents, one table for each half of them."""
    known = trusted_texts(docs, trusted)
    return [trigram_counts(known.where(F.col("half") == number), number) for number in (0, 1)]


def _count_half(texts: DataFrame, number: int, part: int, parts: int, dealt_by: tuple[str, str]) -> DataFrame:
    return trigram_counts(texts.where(F.col("half") == number), number, part, parts, dealt_by)


def _frequencies(count: str) -> list[Column]:
    """How many counts are 1, 2, 3 and 4."""
    return [F.count_if(F.col(count) == k).alias(f"{count}{k}") for k in range(1, 5)]


def _discounts(frequencies: list[int]) -> list[float]:
    """The modified Kneser-Ney discounts of counts 1, 2 and 3 or more."""
    n1, n2, n3, n4 = frequencies
    share = n1 / (n1 + 2 * n2) if n1 else 0.5
    following = ((n1, n2, 1), (n2, n3, 2), (n3, n4, 3))
    return [min(k, max(0.1, k - (k + 1) * share * more / less)) if less else 0.5 * k for less, more, k in following]


def _discounted(counts: DataFrame, discounts: list[float]) -> DataFrame:
    """Counts with their discounts ``d``."""
    one, two, more = discounts
    return counts.withColumn("d", F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more))


class KneserNey:
    """A model as ``weights`` (``key, weight, context``) and ``floor``, the log probability of a word without any weights.

    ``context`` tells the weights of n-grams that a word follows from those of n-grams that it ends.
    With several ``parts``, ``weights`` has one of them at a time, at first none; see ``turn_to``.
    ``trigrams`` are counts as from ``trigram_counts``, or a function that counts those of one part, given its number, the
    number of parts and the two words to deal them out by.
    """

    def __init__(self, trigrams: DataFrame | Callable[[int, int, tuple[str, str]], DataFrame], parts: int = 1):
        self.parts = parts
        self.count = trigrams if callable(trigrams) else lambda part, parts, _: trigrams.where(_in_part("b", part, parts))
        self.folder = PassingFolder(SparkSession.active(), "model")
        number = F.count(F.lit(1)).alias("n")
        found = np.zeros(8, np.int64)
        rounds = -(-parts // 2)  # counts take less room than weights and the texts that meet them
        for part in range(rounds):
            pairs = self.count(part, rounds, ("b", "c")).withColumnRenamed("n", "t").groupBy("b", "c").agg(number, *_frequencies("t"))
            pairs = self._write(pairs, "counted")
            found += pairs.agg(*(F.coalesce(F.sum(f"t{k}"), F.lit(0)) for k in range(1, 5)), *_frequencies("n")).first()
            ends = self._write(pairs.groupBy("c").agg(number), "ends", "append")
            contexts = self._write(pairs.groupBy("b").agg(F.sum("n").alias("total"), number, *_frequencies("n")[:2]), "contexts", "append")
        self.of_three, self.of_two = _discounts(found[:4].tolist()), _discounts(found[4:].tolist())
        one, two, more = self.of_two
        cut = F.col("n1") * one + F.col("n2") * two + (F.col("n") - F.col("n1") - F.col("n2")) * more
        self.after_one = contexts.select("b", "total", (cut / F.col("total")).alias("rest"))
        words = self._write(ends.groupBy("c").agg(F.sum("n").alias("n")), "words")
        words = _discounted(words, _discounts(list(words.agg(*_frequencies("n")).first())))
        total, cut, size = words.agg(F.sum("n"), F.sum("d"), F.count(F.lit(1))).first()
        self.spread = cut / total / (size + 1) if size else 0.0
        self.floor = float(np.log(self.spread)) if size else -np.inf
        self.single = words.select("c", ((F.col("n") - F.col("d")) / F.lit(total or 1) + self.spread).alias("single"))
        if parts == 1:
            self.turn_to(0)

    def _write(self, rows: DataFrame, purpose: str, mode: str = "overwrite") -> DataFrame:
        """Rows written to the model's own folder, in place of those of the part before unless they are appended."""
        path = f"{self.folder}/{purpose}"
        rows.write.mode(mode).parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def turn_to(self, part: int) -> None:
        """Work out the ``weights`` of one part of the n-grams; those of the part before are gone."""
        def own(rows: DataFrame, word: str) -> DataFrame:
            return rows.where(_in_part(word, part, self.parts))
        context = Window.partitionBy("a", "b")
        three = _discounted(self.count(part, self.parts, ("a", "b")), self.of_three).select(
            "a", "b", "c", ((F.col("n") - F.col("d")) / F.sum("d").over(context)).alias("gain"),
            F.when(F.row_number().over(context.orderBy("c")) == 1, F.log(F.sum("d").over(context) / F.sum("n").over(context))).alias("rest"))
        three = self._write(three.withColumns({name: F.col(name).cast("float") for name in ("gain", "rest")}), "trigrams")
        two = _discounted(three.groupBy("b", "c").agg(F.count(F.lit(1)).alias("n")), self.of_two)
        after_one = own(self.after_one, "b")
        gain, lower = (F.col("n") - F.col("d")) / F.col("total"), F.col("rest") * F.col("single")
        pairs = self._write(two.join(after_one, "b").join(self.single, "c").select(
            "b", "c", (gain + lower).alias("p"), F.log1p(gain / lower).alias("weight")), "pairs")
        triples = three.drop("rest").join(pairs.select("b", "c", "p"), ["b", "c"])
        parts = [(own(self.single, "c"), ["c"], F.log(F.col("single") / F.lit(self.spread)), False), (after_one, ["b"], F.log("rest"), True),
                 (pairs, ["b", "c"], F.col("weight"), False), (three.where("rest IS NOT NULL"), ["a", "b"], F.col("rest"), True),
                 (triples, ["a", "b", "c"], F.log1p(F.col("gain") / F.col("p")), False)]
        found = [rows.select(_key(*words).alias("key"), weight.cast("float").alias("weight"), F.lit(context).alias("context"))
                 for rows, words, weight, context in parts]
        # Written, so that the shuffles of these joins are gone before texts are scored.
        self.weights = self._write(reduce(DataFrame.union, found), "weights")


def _look_up(texts: pa.Table, model: pa.Table) -> pa.Table:
    """Sums of the weights of one part of the n-grams, for each text of each block."""
    keys = model["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, first = np.unique(keys[order], return_index=True)
    weights = np.add.reduceat(model["weight"].to_numpy()[order].astype(float), first) if len(keys) else np.zeros(0)
    sums = []
    for wanted, members in zip(texts["keys"], texts["members"]):
        wanted, members = np.frombuffer(wanted.as_buffer(), np.uint64), np.frombuffer(members.as_buffer(), np.uint16)
        found = np.zeros(len(wanted))
        if len(keys):
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            found = np.where(keys[at] == wanted, weights[at], 0.0)
        each = np.repeat(found, np.diff(np.flatnonzero(members >= _NEW), append=len(members)))
        sums.append(np.bincount(members & (_NEW - 1), each).astype(float).tobytes())
    return texts.drop_columns(["keys", "members"]).append_column("sums", pa.array(sums, pa.binary()))


def _block_sums(parts: pa.Table) -> pa.Table:
    """Sums of the weights of the texts of one block over all shards, always added in the same order."""
    parts = parts.sort_by("shard")
    header = {name: parts[name][0].values for name in ("doc_id", "lang", "print", "words", "model")}
    logs = np.zeros(len(header["words"]))
    for part in parts["sums"]:
        found = np.frombuffer(part.as_buffer())
        logs[:len(found)] += found
    return pa.table(header | {"logs": pa.array(logs)})


def characters_of(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.length(text_or_empty()))).first()[0] or 0


def sum_weights(rows: DataFrame, models: list[KneserNey], part: int, shards: int) -> DataFrame:
    """``doc_id, lang, print, words, model, logs``: the sum of the weights that each document has in one part of the n-grams."""
    parts = models[0].parts
    edges = np.array([-(-(shard << 32) // shards) << 32 for shard in range(1, shards)], np.uint64)

    def block(number: int, held: list[pa.RecordBatch], hashes: list[np.ndarray], sizes: list[np.ndarray]) -> pa.RecordBatch:
        table, sizes = pa.Table.from_batches(held), np.concatenate(sizes)
        keys, members = text_keys(np.concatenate(hashes), sizes, part, parts)
        order = np.argsort(keys)
        keys, members = keys[order], members[order]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        members[new] |= _NEW
        cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
        slices = [slice(*ends) for ends in zip(cuts, cuts[1:])]

        def once(values: pa.Array) -> pa.Array:  # with the first shard only
            return pa.ListArray.from_arrays(pa.array([0] + [len(values)] * shards, pa.int32()), values)
        return pa.record_batch({
            "shard": pa.array(range(shards), pa.int32()), "block": pa.array([number] * shards, pa.int64()),
            "keys": pa.array([keys[s][new[s]].tobytes() for s in slices], pa.binary()),
            "members": pa.array([members[s].tobytes() for s in slices], pa.binary()),
            **{name: once(table[name].combine_chunks()) for name in ("doc_id", "lang", "print")},
            "words": once(pa.array(sizes - 2)), "model": once(table["model"].combine_chunks())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = TaskContext.get().partitionId() << 32, []
        for batch, hashes, sizes in text_hashes(batches):
            salts = np.array(_SALTS, np.uint64)[batch.column("model").to_numpy()]
            held.append((batch.drop_columns(["text"]), hashes ^ np.repeat(salts, sizes), sizes))
            if sum(len(h) for _, h, _ in held) >= BLOCK_WORDS or sum(len(s) for *_, s in held) > _NEW - 1_000:
                yield block(number, *map(list, zip(*held)))
                number, held = number + 1, []
        if held:
            yield block(number, *map(list, zip(*held)))

    columns = [StructField("doc_id", rows.schema["doc_id"].dataType), StructField("lang", StringType()), StructField("print", LongType()),
               StructField("words", LongType()), StructField("model", IntegerType())]
    header = [StructField(column.name, ArrayType(column.dataType)) for column in columns]
    place = [StructField("shard", IntegerType()), StructField("block", LongType())]
    texts = rows.select("doc_id", "lang", "text", "model", F.xxhash64("text").alias("print")).mapInArrow(
        run, StructType([*place, StructField("keys", BinaryType()), StructField("members", BinaryType()), *header]))
    shard = F.shiftright(F.shiftrightunsigned("key", 32) * F.lit(shards), 32).cast("int")
    weights = reduce(DataFrame.union, [model.weights for model in models]).select(shard.alias("shard"), "key", "weight")
    sums = texts.groupBy("shard").cogroup(weights.groupBy("shard")).applyInArrow(
        _look_up, StructType([*place, *header, StructField("sums", BinaryType())]))
    return sums.groupBy("block").applyInArrow(_block_sums, StructType([*columns, StructField("logs", DoubleType())]))


def score_documents(rows: DataFrame, models: list[KneserNey]) -> DataFrame:
    """``doc_id, lang, perplexity`` of each document; ``model`` is the number of the model that scores it."""
    shards, parts = 1 + characters_of(rows) // SHARD_CHARACTERS, models[0].parts
    found = []
    for part in range(parts):
        if parts > 1:
            for model in models:
                model.turn_to(part)
        found.append(stored(sum_weights(rows, models, part, shards), "sums"))
    # Rows that are the same throughout have the same sums.  Decimals add up to the same sum in any order.
    same = reduce(DataFrame.union, found).groupBy("doc_id", "lang", "print", "words", "model").agg(
        F.sum(F.col("logs").cast("decimal(28,12)")).cast("double").alias("logs"), (F.count(F.lit(1)) / parts).cast("int").alias("times"))
    floor = F.element_at(F.array(*(F.lit(model.floor) for model in models)), F.col("model") + 1)
    perplexity = F.exp(-floor - F.col("logs") / F.col("times") / F.col("words"))
    return same.select("doc_id", "lang", F.explode(F.array_repeat(perplexity, F.col("times"))).alias("perplexity"))


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, lang, perplexity, highest, accepted`` with one row per document.

    Each half of the trusted documents makes a model, which scores all
    documents of the other half, trusted or not.  A document is accepted if its
    perplexity is at most ``highest``, the QUANTILE of the trusted
    documents of its language.  Languages without trusted documents, and
    null ones, take the quantile of all languages together.  A null or empty text is scored as an empty one.
    Without any trusted document, everything is accepted and the limit is
    null.  Repeated rows are judged alike; other columns are ignored.
    """
    rows = docs.select("doc_id", "text", "lang", (1 - half()).alias("model"))
    trusted = stored(trusted_documents(labels), "trusted")
    with short_lived_shuffles(docs.sparkSession):
        parts = min(PARTS, 1 + characters_of(docs) // PART_CHARACTERS)
        # Written once, as every part of the n-grams is counted in them anew.
        folder = PassingFolder(docs.sparkSession, "trusted-texts")
        trusted_texts(docs, trusted).write.partitionBy("half").option("compression", "zstd").parquet(str(folder))
        texts = docs.sparkSession.read.schema("text string, half int").parquet(str(folder))
        models = [KneserNey(partial(_count_half, texts, number), parts) for number in (0, 1)]
        scored = stored(score_documents(rows, models), "perplexities")
        for passing in (folder, *(model.folder for model in models)):
            passing.delete()
    return within_limits(scored, trusted)


def within_limits(scored: DataFrame, trusted: DataFrame) -> DataFrame:
    """Judge perplexities by the high quantile of the trusted documents of the same language."""
    known = scored.join(trusted, "doc_id", "left_semi")
    limit = F.percentile_approx("perplexity", QUANTILE, 10_000)
    # Written first, so that Spark knows how few rows these are when it plans the join.
    by_language = stored(known.where("lang IS NOT NULL").groupBy("lang").agg(limit.alias("own")), "limits")
    overall = known.agg(limit.alias("shared"))  # one row
    judged = scored.join(by_language, "lang", "left").join(F.broadcast(overall))
    return judged.select("doc_id", "lang", "perplexity", F.coalesce("own", "shared").alias("highest")).withColumn(
        "accepted", F.coalesce(F.col("perplexity") <= F.col("highest"), F.lit(True)))
