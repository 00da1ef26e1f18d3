"""Near words against a comparison of all pairs."""

import random
from collections import Counter

import numpy as np
import pytest

from faregate.llm.spelling import FmIndex, letter_runs, spelling_groups


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(counts, factor):
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    rows, forms = {}, {}
    for word, n in words.items():
        others = [(-words[o], o) for o in words if near(word, o)]
        best = min(others, default=(0, None))
        forms[word] = best[1] if others and -best[0] >= factor * n else None
        rows[word] = [n, len(others), forms[word], -best[0] if forms[word] else None]
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        rows[word].append(root)
    return {word: tuple(row) for word, row in rows.items()}


def made_up_words(seed, letters, count):
    rng = random.Random(seed)
    words = {"".join(rng.choice(letters) for _ in range(rng.randrange(6, 12))) for _ in range(count)}
    for word in list(words) * 3:
        at = rng.randrange(len(word) + 1)
        words.add(word[:at] + rng.choice(["", rng.choice(letters)]) + word[at + rng.randrange(2):])
    return sorted(words)


@pytest.mark.parametrize("letters, shard_words", [("ab", 20_000), ("abcdé", 40), ("aßÿÀz", 20_000)])
def test_groups_equal_a_comparison_of_all_pairs(spark, letters, shard_words):
    rng = random.Random(7)
    counts = Counter({word: rng.choice([1, 2, 3, 20, 40, 500]) for word in made_up_words(1, letters, 120)})
    counts["ab" * 60] = 2
    counts["ab" * 60 + "b"] = 30
    runs = [(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1), ("", 1)]
    found = spelling_groups(spark.createDataFrame(runs, "run string, n int").repartition(3), shard_words=shard_words).collect()
    assert {r.word: tuple(r)[1:] for r in found} == plain_groups(counts, 10) and len(found) == len({r.word for r in found})


def test_index_finds_each_word_once():
    words = made_up_words(3, "abc", 300)
    index = FmIndex(words)
    exact = np.array([len(word) // 2 for word in words])
    left, right = index.one_error(words, exact, True)
    found = [(words[a], words[b]) for a, b in zip(left.tolist(), right.tolist())]
    want = {(a, b) for a, half in zip(words, exact) for b in words if near(a, b) and a[-half:] == b[-half:]}
    assert len(found) == len(set(found)) and set(found) == want


def test_letter_runs(spark):
    docs = [(1, "Straßenbahn, ÉCOLIER2abcdefg short Ωabcdefgh"), (2, None), (3, ""), (None, "x" * 100_000)]
    found = [tuple(r) for r in letter_runs(spark.createDataFrame(docs, "doc_id long, text string")).collect()]
    assert found == [(1, "straßenbahn"), (1, "Écolier"), (1, "abcdefg"), (1, "abcdefgh"), (None, "x" * 100_000)]
    assert spelling_groups(spark.createDataFrame([], "run string")).isEmpty()
