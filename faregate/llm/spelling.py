"""Spelling variants: words of a corpus that differ by one character, grouped around their frequent form.

Of two words that differ by one character, one half is the same in both.  So
every word is dealt out by its halves, and meets the words that share one in
a shard.  Each shard holds an FM-index of its delimited words: a half is
matched exactly from its end of the word, and the match is extended across
the other half with one error, as intervals of suffix ranks.  For matches
from the front, the words are indexed backwards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregate.llm.texts import stored

LEAST_LETTERS = 7
LEAST_COUNT = 2
FORM_FACTOR = 10  # a form is so many times as frequent as its variant
SHARD_WORDS = 20_000
BATCH = 5_000

#: Letters of Western European languages.
LETTERS = r"[A-Za-zÀ-ÿ]"


def letter_runs(docs: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """``doc_id, run``: every unbroken run of ``least`` or more letters in the texts, with A-Z lower-cased; null texts have none."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least},}}"), F.lit(0)))
    return docs.select("doc_id", runs.alias("run")).withColumn(
        "run", F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


class FmIndex:
    """Suffix ranks of delimited words, searched from the words' ends towards their starts.

    The text is a row of words, each followed by a delimiter.  Equal
    suffixes of different words stand in the order of the words.
    """

    def __init__(self, words: list[str]):
        self.letters = np.unique(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32))
        codes, starts, ends = self._encode(words)
        order = self._suffix_order(codes, starts, ends)
        before = codes[order - 1]  # the letter before each suffix; the first word follows the last delimiter
        self.counts = np.zeros((len(codes) + 1, len(self.letters) + 2), np.int32)
        self.counts[np.arange(1, len(codes) + 1), before] = 1
        np.cumsum(self.counts, axis=0, out=self.counts)
        self.first = np.concatenate([[0], np.cumsum(self.counts[-1])[:-1]]).astype(np.int32)
        self.words = np.searchsorted(starts, order[before == 0])  # the words in the order of their whole suffixes

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Letter codes of words, and where each starts and ends; 0 is the delimiter, the last code any letter not in the index."""
        text = np.frombuffer("".join(word + "\n" for word in words).encode("utf-32-le"), np.uint32)
        places = np.minimum(np.searchsorted(self.letters, text), len(self.letters) - 1)
        codes = np.where(text == 10, 0, np.where(self.letters[places] == text, places + 1, len(self.letters) + 1))
        ends = np.flatnonzero(codes == 0)
        return codes, np.concatenate([[0], ends[:-1] + 1]), ends

    def _suffix_order(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Suffixes in order, compared up to their delimiter, by doubling the number of letters compared."""
        bits = len(self.letters).bit_length()
        total, taken = len(codes), 62 // bits
        left = np.repeat(ends, ends - starts + 1) - np.arange(total)  # letters up to the delimiter
        keys, padded = np.zeros(total, np.int64), np.concatenate([codes, np.zeros(taken, codes.dtype)])
        for step in range(taken):
            keys = keys << bits | np.where(left >= step, padded[step:step + total], 0)
        while True:
            order = np.argsort(keys, kind="stable")
            later = np.zeros(total, bool)  # whether a suffix differs from the one before it, or is compared to its end
            later[1:] = (keys[order][1:] != keys[order][:-1]) | (left[order][1:] < taken)
            if later[1:].all():
                return order
            ranks = np.empty(total, np.int64)
            ranks[order] = np.cumsum(later)
            following = np.zeros(total, np.int64)
            following[:max(0, total - taken)] = ranks[taken:]
            keys, taken = ranks * (total + 1) + np.where(left >= taken, following, 0), taken * 2

    def _step(self, low: np.ndarray, high: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the suffixes that put a letter before those of the given intervals."""
        return self.first[letters] + self.counts[low, letters], self.first[letters] + self.counts[high, letters]

    def one_error(self, words: list[str], exact: np.ndarray, edge_errors: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a given word and a word of the index that equals it but for one error before its last ``exact`` letters.

        In a run of equal letters, an error counts where the search enters
        the run, so each pair is found once.  Errors that can as well stand at the
        edge of the exact part are only found with ``edge_errors``.
        """
        codes, start, ends = self._encode(words)
        at = ends - 1
        low, high = np.zeros(len(words), np.int32), np.full(len(words), len(self.words), np.int32)
        number, found, step = np.arange(len(words)), [], 0
        pending = [[], [], [], []]  # states after the error: query, low, high, next letter

        def add(*state: np.ndarray) -> None:
            for kept, values in zip(pending, state):
                kept.append(values)
        while len(number):
            inner = step >= exact[number]
            if inner.any():
                n, lo, hi, here = number[inner], low[inner], high[inner], at[inner]
                edge, more = step == exact[n], here >= start[n]
                own, last = codes[here], codes[here + 1]
                lows, highs = self.first + self.counts[lo], self.first + self.counts[hi]
                row, letter = np.nonzero(highs[:, 1:] > lows[:, 1:])
                letter += 1
                change = more[row] & (letter != own[row])
                add(n[row[change]], lows[row[change], letter[change]], highs[row[change], letter[change]], here[row[change]] - 1)
                put_in = np.where(edge[row], edge_errors, letter != last[row])
                add(n[row[put_in]], lows[row[put_in], letter[put_in]], highs[row[put_in], letter[put_in]], here[row[put_in]])
                left_out = more & ((own != last) | (edge & edge_errors))
                add(n[left_out], lo[left_out], hi[left_out], here[left_out] - 1)
            go_on = at >= start[number]
            number, low, high, at = number[go_on], low[go_on], high[go_on], at[go_on]
            low, high = self._step(low, high, codes[at])
            alive = high > low
            number, low, high, at, step = number[alive], low[alive], high[alive], at[alive] - 1, step + 1
        if not pending[0]:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        number, low, high, at = map(np.concatenate, pending)
        while len(number):
            done = at < start[number]
            if done.any():
                first, last = self.counts[low[done], 0], self.counts[high[done], 0]
                sizes = last - first
                places = np.repeat(last - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
                found.append((np.repeat(number[done], sizes), self.words[places]))
            number, low, high, at = number[~done], low[~done], high[~done], at[~done]
            low, high = self._step(low, high, codes[at])
            alive = high > low
            number, low, high, at = number[alive], low[alive], high[alive], at[alive] - 1
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(map(np.concatenate, zip(*found)))


_NEAR = "word string, n_near long, form string, form_n long"


def _search_shard(table: pa.Table) -> pa.Table:
    """``word, n_near, form, form_n``: for each word that asks in a shard, its near words there and the most frequent of them."""
    backwards = table["side"][0].as_py() == 0
    asking = table.filter(table["asks"])
    answering = table.filter(table["answers"]).sort_by("word")  # bytes sort like code points
    names, n = answering["word"].to_pylist(), answering["n"].to_numpy()
    words, halves, other_halves = asking["word"].to_pylist(), asking["half"].to_numpy(), answering["half"].to_numpy()
    if backwards:
        names, words = [name[::-1] for name in names], [word[::-1] for word in words]
    found = [pa.table({"word": pa.array([], pa.string()), "n_near": pa.array([], pa.int64()), "form": pa.array([], pa.string()),
                       "form_n": pa.array([], pa.int64())})]
    index = FmIndex(names) if names else None
    for start in range(0, len(words) if index else 0, BATCH):
        left, right = index.one_error(words[start:start + BATCH], halves[start:start + BATCH], backwards)
        same = halves[left + start] == other_halves[right]  # a word answers under two lengths of half; each pair meets under one
        left, right = left[same] + start, right[same]
        order = np.lexsort((right, -n[right], left))
        asked, first, sizes = np.unique(left[order], return_index=True, return_counts=True)
        best = right[order][first]
        found.append(pa.table({"word": asking["word"].take(pa.array(asked)), "n_near": pa.array(sizes, pa.int64()),
                               "form": answering["word"].take(pa.array(best)), "form_n": pa.array(n[best], pa.int64())}))
    return pa.concat_tables(found)


def _dealt(words: DataFrame, shard_words: int) -> DataFrame:
    """Each word under the halves by which it asks for others, and under those by which others ask for it, in shards.

    A half that more words share than fit a shard is split: each of these
    words answers in one part of it and asks in all parts.
    """
    size, sides = F.length("word"), []
    for side in (0, 1):  # the front half is the shorter one where the number of letters is odd
        halves = F.array_distinct(F.array(*[F.floor((size + other + side) / 2).cast("int") for other in (-1, 0, 1)]))
        shared = F.expr("left(word, half)" if side == 0 else "right(word, half)")
        sides.append(words.select("word", "n", F.lit(side).alias("side"), F.explode(halves).alias("half"))
                     .withColumn("asks", F.col("half") == F.floor((size + side) / 2)).withColumn("key", F.xxhash64("side", "half", shared)))
    rows = sides[0].union(sides[1])
    most = shard_words // 2
    large = rows.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / most).alias("parts")).where("parts > 1")
    own = F.expr("pmod(xxhash64(word), coalesce(parts, 1))")
    parts = F.when(F.col("asks"), F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)).otherwise(F.array(own))
    rows = rows.join(stored(large, "large-halves"), "key", "left").withColumn("own", own).withColumn("part", F.explode(parts))
    shards = max(1, 2 * words.count() // shard_words)
    return rows.select("word", "n", "side", "half", "asks", (F.col("part") == F.col("own")).alias("answers"),
                       F.pmod(F.xxhash64("key", "part"), F.lit(shards)).alias("shard"))


def _with_roots(words: DataFrame) -> DataFrame:
    """Add ``root``, where a word's forms lead; each round doubles the number of forms followed."""
    chains = stored(words.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "forms")
    while True:
        further = chains.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(chains.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                     F.col("further").isNotNull().alias("moved")), "form-chains")
        if longer.where("moved").isEmpty():
            return words.join(chains, "word", "left").withColumn("root", F.coalesce("root", "word"))
        chains = longer.select("word", "root")


def spelling_groups(runs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, factor: int = FORM_FACTOR,
                    shard_words: int = SHARD_WORDS) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` of the distinct words among the occurrences ``run``.

    Words have ``least_letters`` or more code points, six at least, and
    occur ``least_count`` times or more, ``n`` times in all.  Two words are near if they differ by one
    inserted, deleted or replaced code point; ``n_near`` counts a word's near
    words.  Its ``form`` is the most frequent of them, the first in
    code-point order of equally frequent ones, if that is ``factor`` times as
    frequent as the word or more.  ``root`` is where the forms lead from
    word to word, or the word itself.

    Null and shorter runs are left out, and so are other columns.  Without
    runs there are no rows.  The time for a word grows with its length, and
    each shard holds about ``shard_words`` words, however many share a half.
    """
    words = stored(runs.where(F.length("run") >= least_letters).groupBy(F.col("run").alias("word")).agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") >= least_count), "vocabulary")
    near = _dealt(words, shard_words).groupBy("side", "shard").applyInArrow(_search_shard, _NEAR)
    best = F.struct((-F.col("form_n")).alias("less"), "form").alias("best")
    rows = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("struct<less:bigint,form:string>").alias("best")).unionByName(
        near.select("word", F.lit(None).cast("long").alias("n"), "n_near", best))
    merged = rows.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    frequent = -F.col("best.less") >= factor * F.col("n")
    return _with_roots(stored(merged.select("word", "n", "n_near", F.when(frequent, F.col("best.form")).alias("form"),
                                            F.when(frequent, -F.col("best.less")).alias("form_n")), "near-words"))
