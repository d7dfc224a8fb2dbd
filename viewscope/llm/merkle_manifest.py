"""A Merkle tree over the rows of a dataset, with a proof for every row.

Rows are the leaves. Each tree (a source, say) joins three neighbours at a time until one
digest is left, and a last tree over these digests gives the root of the whole dataset.
Whoever knows the root can check any single row with its proof, a few digests long.

Only every fourth level is stored: a block of up to 81 neighbours is one row of a table. To
extract proofs, each task works out the levels between from a block's stored digests, hands
the neighbours that it finds there to the block's members and forgets the levels again. So
storage stays close to the leaves alone, no row is larger than a block, and a lost task is
repeated from the stored blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewscope.llm.written import written

#: Neighbours that are joined into one digest.
FAN = 3
#: Levels from one stored level to the next.
STRIDE = 4
BLOCK = FAN**STRIDE

_PROOF = "left array<string>, right array<string>"


def field_digest(*fields: Column) -> Column:
    """SHA-256 of the fields in order, as lowercase hex: each is its length in UTF-8 bytes, a colon and its text, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded_root(leaf: Column) -> Column:
    """The root that follows from a leaf and the columns ``left`` and ``right`` of its proof."""
    steps = F.arrays_zip("left", "right")
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def levels_above(digests: list[str], height: int | None) -> list[list[str]]:
    """The given nodes and the levels above them: ``height`` of them, or up to a single node."""
    levels = [digests]
    while len(levels) <= height if height is not None else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + FAN]).encode()).hexdigest() for i in range(0, len(below), FAN)])
    return levels


def _height(is_last: bool) -> int | None:
    """A tree's only block ends in a single node; any other one is joined up to the next stored level."""
    return None if is_last else STRIDE


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``place``, a node's number from 0 within its tree, and ``n_nodes`` of the tree.

    Sorted partitions are written, and each one's rows of a tree begin where those of earlier partitions end.
    """
    keys = ["tree", *(F.col(c).asc_nulls_first() for c in order), "row"]
    nodes = nodes.withColumn("row", F.monotonically_increasing_id())  # lets Spark split repeated rows
    nodes = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("row")
    nodes = written(nodes.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()))
    parts = nodes.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("tree").orderBy("part")
    parts = parts.select(
        "tree",
        "part",
        (F.sum("n").over(earlier) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("n_nodes"),
    )
    return nodes.join(parts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row for each block of neighbours, in order."""
    member = F.struct("place", "digest", *(c for c in nodes.columns if c == "carried"))
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"), "n_nodes").agg(F.array_sort(F.collect_list(member)).alias("members"))
    return written(blocks)


def _tops(blocks: DataFrame) -> DataFrame:
    """The node that each block is joined into."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, last = batch.column(3).to_pylist(), batch.column(2).to_pylist()
            tops = [levels_above(d, _height(n <= BLOCK))[-1][0] for d, n in zip(digests, last)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(2), pa.array(tops, pa.string())], ["tree", "place", "n_below", "digest"])

    rows = blocks.select("tree", "block", "n_nodes", F.col("members.digest").alias("digests"))
    return rows.mapInArrow(run, "tree string, place long, n_below long, digest string")


def _neighbours(digests: list[str], height: int | None) -> list[tuple[list[str], list[str]]]:
    """For each node of a block, what stands left and right of its ancestors on every level."""
    levels = levels_above(digests, height)[:-1]
    out = []
    for place in range(len(digests)):
        left, right = [], []
        for level in levels:
            run = place - place % FAN
            left.append("".join(level[run:place]))
            right.append("".join(level[place + 1 : run + FAN]))
            place //= FAN
        out.append((left, right))
    return out


def _member_proofs(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Every member's proof: its neighbours inside the block, then those of the block's own node."""
    carried = [f for f in blocks.schema["members"].dataType.elementType if f.name == "carried"]
    schema = T.StructType([*T.StructType.fromDDL("tree string, place long, digest string, subroot string").fields, *carried, *T.StructType.fromDDL(_PROOF).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                tree, n_nodes, subroot, left, right = (batch.column(i)[at].as_py() for i in range(5))
                members = batch.column(5)[at].values
                found = _neighbours(members.field("digest").to_pylist(), _height(n_nodes <= BLOCK))
                n = len(members)
                columns = [pa.array([tree] * n, pa.string()), members.field("place"), members.field("digest"), pa.array([subroot] * n, pa.string())]
                columns += [members.field(f.name) for f in carried]
                columns += [pa.array([own[side] + rest for own in found], pa.list_(pa.string())) for side, rest in ((0, left), (1, right))]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    rows = blocks.join(above, ["tree", "block"]).select("tree", "n_nodes", "subroot", "left", "right", "members")
    return rows.mapInArrow(run, schema)


@dataclass(frozen=True)
class Forest:
    """Stored levels of several trees, from the leaves up, and each tree's last node."""

    stored: list[DataFrame]
    tops: DataFrame

    @classmethod
    def of(cls, leaves: DataFrame, order: list[str]) -> Forest:
        """``leaves`` has tree, digest and carried, a struct that stays with the leaf."""
        nodes, stored, tops = _numbered(leaves, order), [], []
        while True:
            stored.append(_blocks(nodes))
            found = written(_tops(stored[-1]))
            tops.append(found.where(F.col("n_below") <= BLOCK).select("tree", F.col("digest").alias("subroot")))
            rest = found.where(F.col("n_below") > BLOCK)
            if rest.isEmpty():
                break
            nodes = rest.select("tree", "place", "digest", F.ceil(F.col("n_below") / BLOCK).alias("n_nodes"))
        joined = tops[0]
        for more in tops[1:]:
            joined = joined.union(more)
        return cls(stored, joined)

    def proofs(self, above: DataFrame) -> DataFrame:
        """A proof for every leaf; ``above`` has each tree's subroot and what its own proof adds (left, right)."""
        found = None
        for number in range(len(self.stored) - 1, -1, -1):
            blocks = self.stored[number]
            roots = blocks.where(F.col("n_nodes") <= BLOCK).select("tree", "block").join(above, "tree")
            if found is not None:
                roots = roots.unionByName(found.select("tree", F.col("place").alias("block"), "subroot", "left", "right"))
            found = _member_proofs(blocks, roots)
        return found


@dataclass(frozen=True)
class Manifest:
    trees: Forest
    over_trees: Forest

    def root(self) -> str | None:
        """The root of the whole dataset; None for an empty one."""
        found = self.over_trees.tops.first()
        return found and found["subroot"]

    def proofs(self) -> DataFrame:
        """For every row: tree, place in it, leaf, subroot, root, the row's key and carried values, and the proof.

        ``left`` and ``right`` have, from the leaf's level up to the root, the digests that stand on either side, joined.
        """
        none = F.array().cast("array<string>")
        top = self.over_trees.tops.select("tree", "subroot", none.alias("left"), none.alias("right"))
        over = self.over_trees.proofs(top).select(F.col("carried.of_tree").alias("tree"), F.col("digest").alias("subroot"), "left", "right")
        found = self.trees.proofs(written(over))
        return found.select("tree", "place", F.col("digest").alias("leaf"), "subroot", F.lit(self.root()).cast("string").alias("root"), "carried.*", "left", "right")


def build_manifest(rows: DataFrame, leaf: Column, tree: Column, key: Column, carry: dict[str, Column] | None = None) -> Manifest:
    """Builds and stores the tree over all rows.

    ``leaf`` is a row's digest (see ``field_digest``), ``tree`` the text by which rows are parted into trees
    (null is a tree of its own and comes first), and ``key`` what they ascend by within a tree, nulls first; ties
    go by digest, so the order of the input doesn't matter. The key is found beside each proof as ``row_key``, and so are
    the values that ``carry`` names. Other columns of the rows are ignored, whatever their names. Repeated rows are leaves
    of their own. An empty table has no root and no proofs.
    """
    carried = {"row_key": key} | (carry or {})
    # A mark before the text gives null a key that joins and sorts before all others.
    named = F.coalesce(F.concat(F.lit("="), tree.cast("string")), F.lit("-"))
    leaves = rows.select(named.alias("tree"), leaf.alias("digest"), F.struct(*(c.alias(name) for name, c in carried.items())).alias("carried"))
    trees = Forest.of(leaves, ["carried.row_key", "digest"])
    tops = trees.tops.select(F.lit("").alias("tree"), F.col("subroot").alias("digest"), F.struct(F.col("tree").alias("of_tree")).alias("carried"))
    return Manifest(trees, Forest.of(tops, ["carried.of_tree"]))
