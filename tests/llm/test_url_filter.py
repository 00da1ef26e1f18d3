"""URL rules against plain string rules, and the scores against a plain Markov model."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from faregate.llm import url_filter
from faregate.llm.url_filter import Rule, judge_urls

SCHEMA = "page_id long, url string, html string, score string, found string"
RULES = (Rule(True, "org"), Rule(False, "shop.org", "/es/"), Rule(False, "com", "/de/"))


class PlainModel:
    """Witten and Bell's smoothing, character by character, over the substrings that both classes together hold often enough."""

    def __init__(self, urls, known, order):
        self.order, self.next = order, defaultdict(Counter)
        for url in urls:
            text = url_filter.START + url + url_filter.END
            for at in range(1, len(text)):
                for size in range(min(order, at) + 1):
                    if text[at - size:at + 1] in known:
                        self.next[text[at - size:at]][text[at]] += 1

    def probability(self, context, letter):
        low = self.probability(context[1:], letter) if context else 2.0 ** -16
        seen = self.next.get(context)
        return (seen[letter] + len(seen) * low) / (seen.total() + len(seen)) if seen else low

    def log_likelihood(self, url):
        text = url_filter.START + url + url_filter.END
        return sum(math.log(self.probability(text[max(0, at - self.order):at], text[at])) for at in range(1, len(text)))


def test_scores_equal_a_plain_model(spark):
    rng = np.random.default_rng(1)
    urls = ["https://a.org/" + "".join(rng.choice(list("abcé/"), rng.integers(0, 9))) for _ in range(60)] + ["", "aaaa"]
    accept = [bool(i % 3) for i in range(len(urls))]
    grams = Counter()
    for url in urls:
        text = url_filter.START + url + url_filter.END
        grams.update(text[i:j] for i in range(len(text)) for j in range(i + 1, min(len(text), i + 4) + 1))
    known = {gram for gram, n in grams.items() if n >= 2 and gram != url_filter.START}
    good, bad = (PlainModel([u for u, a in zip(urls, accept) if a == kind], known, 3) for kind in (True, False))
    tests = [*urls, "https://b.com/new", "😀x"]
    weights = url_filter.substring_weights(spark.createDataFrame(list(zip(urls, accept)), "url string, accept boolean"), order=3)
    found = url_filter.likelihood_ratios(spark.createDataFrame(list(enumerate(tests)), "row long, url string"), weights, order=3)
    for row, score in found.collect():
        want = (good.log_likelihood(tests[row]) - bad.log_likelihood(tests[row])) / (len(tests[row]) + 1)
        assert abs(score - want) < 1e-9, tests[row]


def test_the_models_are_bounded(spark):
    rng = np.random.default_rng(2)
    urls = [("".join(rng.choice(list("abcdefgh"), 30)), True) for _ in range(300)]
    weights = url_filter.substring_weights(spark.createDataFrame(urls, "url string, accept boolean"), model_grams=100)
    assert weights.groupBy("gram").count().where("count > 1").isEmpty() and weights.count() <= 5 * 100 + 1


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up URLs in which the first letters of a path tell what the rules think of the host."""
    rng = np.random.default_rng(3)
    hosts = [("http://a.org/", "news"), ("http://b.com/de/", "sale"), ("http://c.net/", "news"), ("http://d.net/", "sale")]
    rows = [(i, host + word + str(rng.integers(1000)), "", "x", "y") for i, (host, word) in enumerate(hosts * 60)]
    odd = [None, "", "no scheme", "HTTP://X.ORG", "ftp://SHOP.org:80/es/a?b#c", "http://my.shop.org/es/?x=http://a.org/", "http://shop.org/ES/1",
           "http://xshop.org/es/", "file:///etc/x", "http://a.org/\nb#", "http://e.net/" + "sale" * 20_000, "://", "http://Éa.org/é"]
    return rows + [(1000 + i, url, None, None, None) for i, url in enumerate(odd)] + [(None, "http://a.org/1", "", "", "")] * 2


def test_verdicts(spark, pages):
    rows = {(r.page_id): r for r in judge_urls(spark.createDataFrame(pages, SCHEMA).repartition(3), RULES).collect()}
    assert len(rows) == len(pages) - 1
    for page_id, url, *_ in pages:
        row = rows[page_id]
        _, mark, rest = (url or "").partition("://")
        host = re.split("[/?#]", rest)[0] if mark else ""
        path = re.split("[?#]", rest[len(host):])[0] if mark else ""
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.host + r.path), default=None)
        assert (row.host, row.path, row.rule) == (host, path, best and best.host + best.path)
        assert row.score is None if best else row.score is not None
        if best:
            assert row.accepted == best.accept
    judged = [rows[i].accepted == (i % 4 == 2) for i in range(240) if i % 4 > 1]
    assert np.mean(judged) > 0.95 and not rows[1010].accepted


def test_without_rules_everything_is_accepted(spark, pages):
    frame = spark.createDataFrame(pages, SCHEMA)
    assert judge_urls(frame, ()).where("accepted AND score IS NULL").count() == len(pages)
    assert judge_urls(frame.limit(0), RULES).isEmpty()
