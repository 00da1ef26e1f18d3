"""Secrets in texts: known patterns, and high-entropy strings found by a sliding window.

Everything is worked out within the row by DataFrame operations, so a scan
is one pass without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregate.llm.texts import text_or_empty

#: An assignment of a value to a telling name; group 1 is the value.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_VALUE = 12
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
KINDS = ("assign", "access", "hex", "entropy")

#: Character classes of candidate strings, with the window in characters and the entropy in bits that a window must reach:
#: hexadecimal digits, letters with digits, base64 for URLs, and plain base64.  99 in 100 random strings of a class that
#: fill one window reach its limit.  A slash parts the first three, so each part of a URL or a file path is judged by
#: itself; plain base64 with slashes must stand free of the signs that lead into a path or go on with it.
CLASSES = ((r"[0-9A-Fa-f]{20,}", 20, 2.85), (r"[A-Za-z0-9]{16,}", 16, 3.1), (r"[A-Za-z0-9+_-]{24,}={0,2}", 24, 3.8),
           (r"(?<![A-Za-z0-9+/._:~%-])[A-Za-z0-9+/]{24,}+={0,2}(?![A-Za-z0-9._~%-])", 24, 3.8))

#: A name in plain words, such as a slug, a path or an identifier; short limits of entropy cannot tell these from secrets.
_WORDS = (r"^[+/_=-]*+(?:(?:(?:[A-Z]*+[a-z]{2,}+|As|At|By|If|In|Is|No|Of|On|Or|To)++[0-9]{0,4}|[a-z][0-9]{0,4}|[A-Z]+[0-9]{0,4}|[0-9]+)"
          r"(?:[+/_=-]++|$))++$")

#: Strings of high entropy that are no secrets: UUIDs, runs of digits, plain words, paths with a folder in plain letters,
#: and sample values.  Except for folders and for the ending that marks sample keys, each rule covers the whole string, so that a
#: secret beside a sample word is still found.  All repeated groups are possessive: others need stack for each repetition.
ALLOWED = (r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$", r"^[0-9+/_=-]++$", _WORDS, r"(?:^|/)[A-Z]?[a-z]{3,}/", r"EXAMPLE(KEY)?$",
           r"^(?i:example|placeholder|0123456789|abcdefghij(?:klmnopqrstuvwxyz)?|abcdef|[+/_=-]++)++$")

#: Code points from ``start`` to ``stop``, the bytes that these are, and the text itself.
_SPAN = "array<struct<start:int,rank:int,stop:int,first:int,last:int,value:string>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number, what ``combine`` (a sum or a maximum) makes of zero and all numbers before it.

    Arrays are copied whenever they grow, so the numbers are taken in blocks
    of the square root of their count.
    """
    def before_each(items: Column, start: Column) -> Column:
        return F.aggregate(items, F.struct(start.alias("last"), F.array().cast("array<int>").alias("all")),
                           lambda done, item: F.struct(combine(done["last"], item).alias("last"),
                                                       F.array_append(done["all"], done["last"]).alias("all")), lambda done: done["all"])

    def over(values: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(values))).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), size - 1), lambda block: F.slice(values, block * size + 1, size))
        return F.when(F.size(values) > 0, _let(blocks, lambda blocks: F.flatten(F.zip_with(blocks, before_each(
            F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, b: combine(a, b))), F.lit(0)), before_each)))).otherwise(F.array().cast("array<int>"))
    return _let(values, over)


def _spans(text: Column, pattern: str, rank: int, group: int = 0, least: int = 0) -> Column:
    """Spans of a pattern's leftmost non-overlapping matches whose group has ``least`` characters or more.

    The lengths of the texts between the matches and of the matches
    themselves, added up, give the places.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)).alias("between"), matches.alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def placed(parts: Column) -> Column:
        def starts(length: Callable[[Column], Column]) -> Column:
            return F.zip_with(_running(F.transform(parts, lambda part: length(part["between"]) + length(part["match"])), lambda a, b: a + b),
                              parts, lambda before, part: before + length(part["between"]))
        return F.zip_with(F.arrays_zip(starts(F.length).alias("start"), starts(F.octet_length).alias("first")), parts, lambda at, part: F.when(
            F.length(part["value"]) >= least, F.struct(
                at["start"].alias("start"), F.lit(rank).alias("rank"), (at["start"] + F.length(part["match"])).alias("stop"),
                at["first"].alias("first"), (at["first"] + F.octet_length(part["match"])).alias("last"), part["match"].alias("value"))))
    return F.when(text.rlike(pattern), F.array_compact(_let(parts, placed))).otherwise(F.array().cast(_SPAN))


def window_entropy(value: Column, window: int) -> Column:
    """The largest Shannon entropy in bits of any ``window`` neighbouring characters; null for shorter strings.

    The window keeps the count of each character.  A window's entropy follows
    from the sum of ``n * log2(n)`` over these counts.  When the window moves
    on, only the counts of the characters that enter and leave change, and
    with them their parts of the sum.
    """
    weights = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)])

    def moved(done: Column, enters: Column, leaves: Column) -> Column:
        more, less = F.element_at(done["counts"], enters), F.when(leaves > 0, F.element_at(done["counts"], leaves)).otherwise(1)
        change = F.element_at(weights, more + 2) - F.element_at(weights, more + 1) + F.element_at(weights, less) - F.element_at(weights, less + 1)
        counts = F.transform(done["counts"], lambda n, at: n + (at + 1 == enters).cast("int") - (at + 1 == leaves).cast("int"))
        total = done["sum"] + F.when(enters == leaves, 0.0).otherwise(change)
        return F.struct(counts.alias("counts"), total.alias("sum"), (done["taken"] + 1).alias("taken"),
                        F.when(done["taken"] + 1 >= window, F.least(done["least"], total)).otherwise(done["least"]).alias("least"))

    def largest(letters: Column) -> Column:
        kinds = F.array_distinct(letters)
        places = _let(kinds, lambda kinds: F.transform(letters, lambda letter: F.array_position(kinds, letter).cast("int")))
        start = F.struct(F.array_repeat(F.lit(0), F.size(kinds)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0).alias("taken"),
                         F.lit(float("inf")).alias("least"))
        pairs = _let(places, lambda places: F.transform(places, lambda place, at: F.struct(
            place.alias("enters"), F.when(at >= window, F.element_at(places, at - window + 1)).otherwise(0).alias("leaves"))))
        return F.aggregate(pairs, start, lambda done, pair: moved(done, pair["enters"], pair["leaves"]),
                           lambda done: math.log2(window) - done["least"] / window)
    return F.when(F.length(value) >= window, _let(F.split(value, ""), largest))


def _covered_to(spans: Column) -> Column:
    """For each of the sorted spans, the furthest end of a known pattern's span that starts before it or with it."""
    return _running(F.transform(spans, lambda span: F.when(span["rank"] < len(KINDS) - 1, span["stop"]).otherwise(0)), F.greatest)


def _all_spans(text: Column) -> Column:
    """All secrets in order, those of the known patterns and the high-entropy strings that no such span covers."""
    entropy = len(KINDS) - 1  # as ranks, the classes follow each other from here on

    def secret(span: Column) -> Column:
        allowed, found = F.lit(False), F.lit(False)
        for rule in ALLOWED:
            allowed = allowed | span["value"].rlike(rule)
        for number, (_, window, bits) in enumerate(CLASSES):
            found = F.when(span["rank"] == entropy + number, window_entropy(span["value"], window) >= bits).otherwise(found)
        return ~allowed & found

    def chosen(spans: Column) -> Column:
        covered = F.zip_with(spans, _covered_to(spans), lambda span, end: F.when((span["rank"] < entropy) | (span["stop"] > end), span))
        kept = F.filter(F.array_compact(covered), lambda span: (span["rank"] < entropy) | secret(span))
        return F.array_sort(F.transform(kept, lambda span: span.withField("rank", F.least(span["rank"], F.lit(entropy)))))
    known = [_spans(text, ASSIGN, 0, 1, ASSIGN_VALUE), _spans(text, ACCESS, 1), _spans(text, HEX, 2)]
    classes = [_spans(text, pattern, entropy + number) for number, (pattern, *_) in enumerate(CLASSES)]
    spans = _let(F.array_sort(F.concat(*known, *classes)), chosen)
    return _let(spans, lambda spans: F.filter(spans, lambda span, at: (at == 0) | (span != F.get(spans, at - 1))))  # of two classes


def find_secrets(docs: DataFrame, known: str = "known", added: str = "added") -> DataFrame:
    """Add two columns with the secrets in ``text`` to all columns of the documents.

    ``known`` holds matches of the patterns, ``added`` high-entropy strings
    that no such match covers.  Both are arrays of ``start, rank, stop`` in
    order: code points with an exclusive end, and the place of the kind in
    ``KINDS``.  A null or empty text has none.  Rows are neither dropped nor
    merged; an empty table stays empty.  Columns that already have one of the two names are
    replaced, so pass names that are free to keep them.
    """
    spans = F.transform(_all_spans(text_or_empty()), lambda span: F.struct(
        span["start"].alias("start"), span["rank"].alias("rank"), span["stop"].alias("stop")))
    last = len(KINDS) - 1
    return docs.withColumn(known, spans).withColumn(added, F.filter(known, lambda span: span["rank"] == last)).withColumn(
        known, F.filter(known, lambda span: span["rank"] < last))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["rank"] + 1), s["start"].cast("string"), s["stop"].cast("string"))))


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mark``, and ``n_chars`` (if there) counted anew.

    Texts without secrets, null ones included, stay as they are, with their
    ``n_chars``, and so do all other columns, whatever their names.
    Overlapping spans are replaced by one mark.
    """
    raw = F.col("text").cast("binary")

    def between(first: Column, last: Column) -> Column:  # bytes are found at once, code points only by counting
        return F.substring(raw, first + 1, last - first).cast("string")

    def clean(spans: Column) -> Column:
        def with_ends(ends: Column) -> Column:
            parts = F.zip_with(spans, ends, lambda span, end: F.when(span["first"] >= end, F.concat(between(end, span["first"]), F.lit(mark))))
            rest = F.greatest(F.element_at(ends, -1), F.element_at(spans, -1)["last"])
            return F.concat(F.array_join(parts, ""), between(rest, F.octet_length("text")))
        return F.when(F.size(spans) > 0, _let(_running(F.transform(spans, lambda span: span["last"]), F.greatest), with_ends))
    clear = "clear"
    while clear in map(str.lower, docs.columns):
        clear += "_"
    redacted = docs.withColumn(clear, _let(_all_spans(text_or_empty()), clean))
    found = F.col(clear).isNotNull()
    changes = {"text": F.coalesce(clear, "text")}
    if "n_chars" in docs.columns:
        changes["n_chars"] = F.when(found, F.length(clear).cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return redacted.withColumns(changes).select(docs.columns)
