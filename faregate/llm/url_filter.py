"""URL filter: lists of hosts and paths decide first, and two character models judge the URLs that no rule fits.

The URLs that the rules accept and those that they reject each train a
variable-order Markov model, smoothed by Witten and Bell's rule.  A URL's
score is the difference of its log-likelihoods under the two, for each
character.  This difference is a sum of one weight for every substring of a
few characters, so URLs are scored by joining their substrings with a small
table of weights and adding these up.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregate.llm.texts import stored

ORDER = 4  # characters of context at most
MODEL_GRAMS = 50_000  # substrings of one length that the models hold at most
LEAST_COUNT = 2
HELD_OUT = 5  # of so many URLs that a rule decides, one helps to set the limit instead of training the models
START, END = "\ufffe", "\uffff"  # no characters of any text
CLASSES = ("accepted", "rejected")


class Rule(NamedTuple):
    """Accept or reject the URLs of a host and its subdomains whose path starts with ``path``."""

    accept: bool
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z lower-cased; empty where there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What stands between the host and the query or fragment; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(url: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as ``struct<accept, rule>``; null where none does."""
    host, path = url_host(url), url_path(url)
    found = F.lit(None).cast("struct<accept:boolean,rule:string>")
    for rule in sorted(rules, key=lambda rule: len(rule.host + rule.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.accept).alias("accept"), F.lit(rule.host + rule.path).alias("rule"))).otherwise(found)
    return found


def substrings(url: Column, longest: int) -> Column:
    """All substrings of up to ``longest`` characters of a URL between two marks, repeats included.

    An empty one stands before each character but the first mark.
    """
    letters = F.concat(F.array(F.lit(START)), F.filter(F.split(url, ""), lambda letter: letter != ""), F.array(F.lit(END)))

    def ending(letters: Column, at: Column) -> Column:
        sizes = F.sequence(F.when(at == 1, 1).otherwise(0), F.least(at, F.lit(longest)))
        return F.transform(sizes, lambda size: F.array_join(F.slice(letters, at - size + 1, size), ""))
    # As an argument of a lambda, the letters are split once and not once for each place.
    return F.flatten(F.element_at(F.transform(F.array(letters), lambda letters: F.transform(
        F.sequence(F.lit(1), F.size(letters)), lambda at: ending(letters, at))), 1))


def _frequent(urls: DataFrame, longest: int, model_grams: int) -> DataFrame:
    """``gram, size, accepted, rejected``: how often the models' substrings occur in the URLs of each class.

    Counts of one length add up to at most the number of characters.  So a
    least count in proportion to that number keeps the substrings of one
    length below ``model_grams``, whatever the URLs.
    """
    characters = urls.agg(F.sum(F.length("url") + 2)).first()[0] or 0
    least = max(LEAST_COUNT, characters // model_grams + 1)
    grams = urls.select("accept", F.explode(substrings(F.col("url"), longest)).alias("gram")).where(~F.col("gram").isin("", START))
    counts = grams.groupBy("gram").agg(F.count_if("accept").alias("accepted"), F.count_if(~F.col("accept")).alias("rejected"))
    return stored(counts.where(F.col("accepted") + F.col("rejected") >= least).withColumn("size", F.length("gram")), "url-substrings")


def _passed_on(kind: str) -> Column:
    """The share of a context's probability that goes to the next shorter context; all of it where the class lacks the context."""
    return F.when(F.col(f"n_{kind}") > 0, F.col(f"t_{kind}") / (F.col(f"n_{kind}") + F.col(f"t_{kind}"))).otherwise(1.0)


def substring_weights(urls: DataFrame, order: int = ORDER, model_grams: int = MODEL_GRAMS) -> DataFrame:
    """``gram, weight``: what each substring adds to the log-likelihood ratio, learnt from URLs ``url, accept``.

    Where a class has n characters after context h, t of them different, it
    gives P(c | h) = (n(hc) + t P(c | h')) / (n + t), with h' as h without
    its first character.  A context thus adds the logarithm of the share
    t / (n + t) that it passes on, and a known substring hc replaces what is
    passed on to c by its own probability.  Below the empty context, all
    characters are equally likely in both classes.
    """
    counts = _frequent(urls, order + 1, model_grams).withColumn("context", F.expr("substring(gram, 1, size - 1)"))
    contexts = stored(counts.groupBy("context").agg(*[F.sum(kind).alias(f"n_{kind}") for kind in CLASSES],
                                                    *[F.count_if(F.col(kind) > 0).alias(f"t_{kind}") for kind in CLASSES]), "url-contexts")

    def ratio(name: str) -> Column:
        return F.log(f"{name}_accepted") - F.log(f"{name}_rejected")
    weights = contexts.select(F.col("context").alias("gram"), *[_passed_on(kind).alias(f"on_{kind}") for kind in CLASSES]).select(
        "gram", ratio("on").alias("weight"))
    shorter = None
    for size in range(1, order + 2):
        level = counts.where(F.col("size") == size).join(contexts, "context")
        if shorter is None:
            level = level.withColumns({f"low_{kind}": F.lit(2.0 ** -16) for kind in CLASSES})
        else:
            low = shorter.select(F.col("gram").alias("suffix"), *[F.col(f"p_{kind}").alias(f"low_{kind}") for kind in CLASSES])
            level = level.withColumn("suffix", F.expr("substring(gram, 2)")).join(low, "suffix")
        level = level.withColumns({f"on_{kind}": _passed_on(kind) * F.col(f"low_{kind}") for kind in CLASSES})
        own = {f"p_{kind}": F.col(f"on_{kind}") + F.when(F.col(f"n_{kind}") > 0, F.col(kind) / (F.col(f"n_{kind}") + F.col(f"t_{kind}")))
               .otherwise(0.0) for kind in CLASSES}
        shorter = stored(level.withColumns(own).select("gram", *own, *[f"on_{kind}" for kind in CLASSES]), "url-probabilities")
        weights = weights.union(shorter.select("gram", (ratio("p") - ratio("on")).alias("weight")))
    return stored(weights.groupBy("gram").agg(F.sum("weight").alias("weight")), "url-weights")


def likelihood_ratios(urls: DataFrame, weights: DataFrame, order: int = ORDER) -> DataFrame:
    """``row, score`` of URLs ``row, url``: the log-likelihood ratio for each character, the end included.

    The weights are bounded by the size of the models.  Each task adds up
    its URLs' weights before the shuffle, which has one row for each URL.
    """
    grams = urls.select("row", F.explode(substrings(F.col("url"), order + 1)).alias("gram"))
    characters = F.count_if(F.col("gram") == "")
    return grams.join(F.broadcast(weights), "gram").groupBy("row").agg((F.sum("weight") / characters).alias("score"))


def score_limit(judged: DataFrame) -> float | None:
    """The limit that best tells URLs ``score, accept`` apart: the sum of both classes' shares of right answers is largest.

    Scores are counted in hundredths; of equally good limits, the one next to
    zero is taken.  Null unless there are URLs of both classes.
    """
    steps = judged.where("score IS NOT NULL").groupBy(F.round(F.greatest(F.least("score", F.lit(20.0)), F.lit(-20.0)), 2).alias("limit")).agg(
        F.count_if("accept").alias("good"), F.count_if(~F.col("accept")).alias("bad"))  # at most 4,001 rows
    below = Window.orderBy("limit").rowsBetween(Window.unboundedPreceding, -1)

    def share_below(name: str) -> Column:
        return F.try_divide(F.coalesce(F.sum(name).over(below), F.lit(0)), F.sum(name).over(Window.partitionBy()))
    right = steps.select("limit", (share_below("bad") - share_below("good")).alias("right")).where("right IS NOT NULL")
    best = right.orderBy(F.desc("right"), F.abs("limit"), "limit").first()
    return best.limit if best else None


def judge_urls(pages: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url", order: int = ORDER,
               model_grams: int = MODEL_GRAMS) -> DataFrame:
    """``key, host, path, rule, score, accepted`` with one row per input row.

    ``rule`` is the longest rule that fits (see :class:`Rule`), and decides.
    URLs without one are accepted if their ``score`` reaches the limit that
    best tells apart the held-out URLs that rules decide.  If the rules
    accept or reject no URL at all, there is nothing to learn from, and all
    others are accepted with a null score.

    A null URL counts as empty.  One without ``://`` has no host and no
    path, so no rule fits, but the models still judge its characters.
    Repeated rows are judged alike; an empty table gives no rows; other
    columns are ignored.
    """
    rows = stored(pages.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.coalesce(url, F.lit("")).alias("url")),
                  "urls").withColumn("found", fitting_rule(F.col("url"), rules))
    decided = rows.where("found IS NOT NULL").select("row", "url", F.col("found.accept").alias("accept"))
    held_out = F.expr(f"pmod(xxhash64(url), {HELD_OUT}) = 0")
    weights = substring_weights(decided.where(~held_out), order, model_grams)
    needed = rows.where(F.col("found").isNull() | held_out).select("row", "url")
    scores = stored(likelihood_ratios(needed, weights, order), "url-scores")
    limit = score_limit(decided.where(held_out).join(scores, "row").select("score", "accept"))
    score = F.when(F.col("found").isNull(), F.col("score") if limit is not None else F.lit(None).cast("double"))
    passes = F.coalesce(score >= F.lit(limit), F.lit(True))
    return rows.join(scores, "row", "left").select(
        F.col("key").alias(key), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), F.col("found.rule").alias("rule"),
        score.alias("score"), F.coalesce("found.accept", passes).alias("accepted"))
