"""The Merkle manifest against a plain tree built in order."""

import hashlib
from collections import defaultdict

import pytest

from faregate.llm.merkle import dataset_manifest, folded_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, path string, row string"


def digest(*values):
    return hashlib.sha256("".join(values).encode()).hexdigest()


def plain_leaf(row):
    values = [None if v is None else str(v) for v in (row[0], row[3], row[2], row[4], row[1])]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def plain_tree(nodes, arity):
    """The top of a list of digests, and each one's siblings from the bottom up."""
    proofs, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, joined = [], []
        for start in range(0, len(nodes), arity):
            run = nodes[start:start + arity]
            for at, members in enumerate(groups[start:start + arity]):
                for member in members:
                    proofs[member] += run[:at] + run[at + 1:]
            above.append(digest(*run))
            joined.append(sum(groups[start:start + arity], []))
        nodes, groups = above, joined
    return nodes[0], proofs


def plain_manifest(rows, arity):
    groups = defaultdict(list)
    for row in rows:
        groups[row[3]].append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {}
    for name in names:
        leaves = sorted((r[0] is not None, r[0] or 0, plain_leaf(r)) for r in groups[name])
        trees[name] = leaves, *plain_tree([leaf for *_, leaf in leaves], arity)
    root, proofs = plain_tree([trees[name][1] for name in names], arity)
    return sorted((leaf, trees[name][1], root, "".join(proof + above))
                  for name, above in zip(names, proofs) for (*_, leaf), proof in zip(trees[name][0], trees[name][2]))


def rows_of(kind):
    rows = [(i * 37 % 2_003, f"Text {i} é", "en", ("a", "b", "a", None, "")[i % 5], i, "x", "y") for i in range(300)]
    rows += [(-5, None, None, "one", None, None, None), (1 << 40, "", None, "Ω", 0, "", ""), ((1 << 63) - 1, "x", "en", "b", 1, "", "")]
    if kind == "repeated":
        rows += [(None, "no id", "en", "a", 5, "", ""), (None, "no id", "en", "a", 5, "", "")] + rows[:40] + [(0, f"other {i}", "en", "a", 1, "", "") for i in range(50)]
    return rows


@pytest.mark.parametrize("arity", [2, 16])
@pytest.mark.parametrize("kind", ["unique", "repeated"])
def test_manifest_equals_a_plain_tree(spark, kind, arity):
    rows = rows_of(kind)
    frame = dataset_manifest(spark.createDataFrame(rows, SCHEMA).repartition(3), arity=arity)
    found = frame.withColumn("again", folded_root(frame.leaf, frame.path)).collect()
    got = sorted((r.leaf, r.subroot, r.root, "".join(s.before + s.after for s in r.path)) for r in found)
    assert got == plain_manifest(rows, arity)
    assert all(r.again == r.root for r in found)
    by_leaf = {plain_leaf(r): (r[0], r[3]) for r in rows}
    assert all(by_leaf[r.leaf] == (r.doc_id, r.source) for r in found)


def test_a_changed_row_gives_another_root(spark):
    rows = rows_of("unique")
    frame = dataset_manifest(spark.createDataFrame(rows, SCHEMA))
    changed = plain_leaf((0, "text", "en", "a", 1))
    from pyspark.sql import functions as F
    assert frame.where(folded_root(F.lit(changed), frame.path) == frame.root).isEmpty()
    assert dataset_manifest(spark.createDataFrame([], SCHEMA)).isEmpty()
