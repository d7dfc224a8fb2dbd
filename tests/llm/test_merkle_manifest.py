"""The Merkle manifest against a plain recursive version, on small rows made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from viewscope.llm.merkle_manifest import build_manifest, field_digest, folded_root, levels_above


def _sha(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _leaf(*fields) -> str:
    return _sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def _top(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0]


def _rows() -> list[tuple]:
    rows = [(i, "big", f"text {i}\nof é") for i in range(700)]
    rows += [(1000 + i, f"s{i % 40}", "x" * i) for i in range(100)]
    rows += [(3000, None, None), (3001, None, ""), (None, "odd", "a"), (5, "odd", None), (5, "odd", None), (4000, "", "empty source")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, s, t, 1, "clash") for i, s, t in _rows()]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, place int, tree string").repartition(5)


def _manifest(docs, **carry):
    return build_manifest(docs, field_digest(F.col("doc_id"), F.col("source"), F.col("text")), F.col("source"), F.col("doc_id"), carry)


def test_roots_and_proofs_match_a_plain_tree(docs):
    trees: dict = {}
    for row in _rows():
        trees.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, _leaf(*row)))
    subroots = {s: _top([leaf for *_, leaf in sorted(leaves)]) for s, leaves in trees.items()}
    ordered = sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))
    root = _top([subroots[s] for s in ordered])

    manifest = _manifest(docs, kept=F.col("text"))
    assert manifest.root() == root
    found = manifest.proofs().withColumn("folded", folded_root(F.col("leaf"))).collect()
    assert len(found) == len(_rows())
    key = lambda row: tuple(x or -1 for x in row[:1]) + (row[1], row[2] or "")
    assert sorted(((r.row_key, r.leaf, r.kept) for r in found), key=key) == sorted(((i, _leaf(i, s, t), t) for i, s, t in _rows()), key=key)
    for r in found:
        assert r.root == root and r.folded == root
        assert r.subroot == subroots[None if r.tree == "-" else r.tree[1:]]
    assert sorted(r.leaf for r in found) == sorted(_leaf(*row) for row in _rows())


def test_neighbours_stand_in_order(docs):
    # A tree of seven leaves: the last one is alone on its level, then third of three.
    small = docs.where("source = 'big' and doc_id < 7")
    leaves = [_leaf(i, "big", f"text {i}\nof é") for i in range(7)]
    joined = levels_above(leaves, None)[1]
    found = {r.row_key: (r.left, r.right) for r in _manifest(small).proofs().collect()}
    assert found[6] == (["", joined[0] + joined[1]], ["", ""])
    assert found[4] == ([leaves[3], joined[0]], [leaves[5], joined[2]])


def test_any_change_shows(docs):
    altered = field_digest(F.col("doc_id"), F.col("source"), F.replace("text", F.lit("\n"), F.lit("")))
    found = _manifest(docs, altered=altered, text=F.col("text")).proofs().withColumn("same", folded_root(F.col("altered")) == F.col("root")).collect()
    assert len(found) == len(_rows()) and all(r.same == ("\n" not in (r.text or "")) for r in found)


def test_empty_and_single(docs):
    nothing = _manifest(docs.where("false"))
    assert nothing.root() is None and nothing.proofs().count() == 0
    one = _manifest(docs.where("doc_id = 3"))
    assert one.root() == _leaf(3, "big", "text 3\nof é") and one.proofs().first().left == []
