"""Merkle manifest of a dataset: digests that prove each record's place and content.

Every record is a leaf.  Each group of records has a tree over its leaves, and the trees' roots have one
more tree over them.  A tree is walked by time-forward processing: nodes are visited in the order of
their labels, and a priority queue hands each node's digest on to its parent.  A second walk in reversed
order hands down the proofs.  Trees are cut into blocks of four levels, 4,096 leaves at most, that Spark's shuffle
brings together, so a queue never holds more than one block; digests between blocks travel as rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from propflow.session import checked_broadcast, cut_lineage

# Children of a node.
FAN = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = "tree string, place long, n long, digest string"


def record_digest(*fields: str | Column) -> Column:
    """SHA-256 of a record as hex: each field is its UTF-8 length, a colon and its text, or ``-`` if null."""
    text = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def fold_proof(leaf: str | Column, proof: str | Column) -> Column:
    """The root that follows from a leaf's digest and its proof; another root than the dataset's shows a changed record."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda digest, run: F.sha2(F.replace(run, F.lit("*"), digest).cast("binary"), 256))


def proof_digest(proof: str | Column) -> Column:
    """SHA-256 of all sibling digests of a proof, from the leaf to the root and from left to right."""
    return F.sha2(F.replace(F.array_join(proof, ""), F.lit("*")).cast("binary"), 256)


def _levels(n: int) -> int:
    """Levels above ``n`` leaves until one node remains."""
    levels = 0
    while n > 1:
        n, levels = -(-n // FAN), levels + 1
    return levels


def climb(leaves: list[str], height: int) -> list[list[str]]:
    """Digests of all nodes of ``height`` levels over the leaves, level by level.

    A node's label is the last leaf below it and its level.  Its children's labels are smaller, so their
    digests lie on top of the queue when its turn comes.
    """
    nodes: list[list[str]] = [[] for _ in range(height + 1)]
    queue: list[tuple[int, int, int, str]] = []

    def finish(level: int, i: int, digest: str) -> None:
        nodes[level].append(digest)
        if level < height:
            last = (i // FAN + 1) * FAN ** (level + 1)
            heappush(queue, (min(last, len(leaves)), level + 1, i, digest))

    for place, leaf in enumerate(leaves):
        finish(0, place, leaf)
        while queue and queue[0][0] == place + 1:
            _, level, child, digest = heappop(queue)
            run = [digest]
            while queue and queue[0][:2] == (place + 1, level):
                run.append(heappop(queue)[3])
            finish(level, child // FAN, sha256("".join(run).encode()).hexdigest())
    return nodes


def descend(nodes: list[list[str]], proof: list[str]) -> list[list[str]]:
    """Each leaf's proof, given all nodes' digests and the proof of the top node.

    Nodes are visited in reversed order of their labels; each hands its proof on to its children.
    """
    out: list[list[str]] = [[]] * len(nodes[0])
    queue = [(0, 1 - len(nodes), 0, proof)]
    while queue:
        _, level, i, proof = heappop(queue)
        if level == 0:
            out[-i] = proof
            continue
        first = -i * FAN
        run = nodes[-level - 1][first : first + FAN]
        for k in range(len(run)):
            own = "".join(run[:k]) + "*" + "".join(run[k + 1 :])
            heappush(queue, (-(first + k + 1) * FAN ** (-level - 1), level + 1, -first - k, [own, *proof]))
    return out


def _numbered(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """Nodes ``tree, key, digest, kept`` with their ``place`` in the tree, by ``key``, and its number of leaves ``n``.

    Rows are sorted by ranges; each range's first place follows from the counts of the ranges before it.
    """
    order = ["tree", "key", "digest", "tie"]
    rows = nodes.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = cut_lineage(spark, rows.select("tree", "digest", "kept", F.monotonically_increasing_id().alias("row")), "leaves")
    rows = rows.withColumn("range", F.shiftright("row", 33))
    ranges = rows.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("size").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select("tree", "range", (before - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("n"))
    placed = rows.join(checked_broadcast(ranges), ["tree", "range"])
    return placed.select("tree", (F.col("row") + F.col("shift")).alias("place"), "n", "digest", "kept")


def _by_block(nodes: DataFrame, size: int):
    return nodes.withColumn("block", F.floor(F.col("place") / size)).groupBy("tree", "block")


def _inner(block: pa.Table, levels: int) -> list[list[str]]:
    return climb(block["digest"].to_pylist(), min(levels, _levels(block["n"][0].as_py())))


def _grow(spark: SparkSession, leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The leaves of some trees, then the nodes over their blocks, and so on up to each tree's root."""
    size = FAN**levels

    def tops(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        top = {"tree": block["tree"][0].as_py(), "place": block["block"][0].as_py(), "n": -(-block["n"][0].as_py() // size), "digest": _inner(block, levels)[-1][0]}
        return pa.Table.from_pylist([top])

    rows, n = [leaves], leaves.agg(F.max("n")).first()[0] or 0
    while len(rows) == 1 or n > 1:
        rows.append(cut_lineage(spark, _by_block(rows[-1], size).applyInArrow(tops, NODE), "nodes"))
        n = -(-n // size)
    return rows


def _prove(rows: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The leaves with their ``subroot`` and ``proof``, from those of the roots; ``rows`` as ``_grow`` returns them."""

    def prove(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        proofs = descend(_inner(block, levels), top["proof"][0].as_py())
        subroot = pa.array([top["subroot"][0].as_py()] * len(block), pa.string())
        return block.drop(["block"]).append_column("subroot", subroot).append_column("proof", pa.array(proofs, pa.list_(pa.string())))

    for nodes in rows[-2::-1]:
        schema = StructType(nodes.schema.fields).add("subroot", StringType()).add("proof", ArrayType(StringType()))
        above = _by_block(nodes, FAN**levels).cogroup(_by_block(above, 1)).applyInArrow(prove, schema)
    return above


def merkle_manifest(spark: SparkSession, records: DataFrame, fields: Sequence[str] = FIELDS, tree: str = "lang", key: str = "doc_id", keep: Sequence[str] = (), block_levels: int = 4) -> DataFrame:
    """Digest and proof of every record: ``key``, the ``keep`` columns, ``leaf, subroot, root, proof``.

    A tree holds the records with one value of ``tree`` in ascending order of ``key``; every eight
    consecutive nodes have a parent, the last ones fewer, until one node remains, the ``subroot``.  The
    subroots, null first and then by their UTF-8 bytes, have a tree of the same form up to ``root``.
    ``proof`` has one string for each level: the digests of the run that the node is in, with ``*`` in
    the node's own place.  ``fold_proof`` recomputes the root from it.

    Nulls are values of their own, also in ``key``, where they come first.  Rows with the same key are
    ordered by their digest; repeated rows are leaves of their own.  An empty table has no rows.  Other
    columns are ignored; ``keep`` must not name one of the result's columns.  ``block_levels`` are the
    levels of a tree that one task walks at once.
    """
    kept = F.struct(*dict.fromkeys([key, *keep]))
    name = F.coalesce(F.concat(F.lit("+"), F.col(tree).cast("string")), F.lit(""))
    leaves = records.select(name.alias("tree"), F.col(key).alias("key"), record_digest(*fields).alias("digest"), kept.alias("kept"))
    trees = _grow(spark, _numbered(spark, leaves), block_levels)
    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.col("tree").alias("kept"))
    crown = _grow(spark, _numbered(spark, subroots), block_levels)
    root = crown[-1].first()
    top = crown[-1].select("tree", "place", F.lit("").alias("subroot"), F.array().cast("array<string>").alias("proof"))
    above = _prove(crown, top, block_levels).select(F.col("kept").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "proof")
    found = _prove(trees, above, block_levels)
    return found.select("kept.*", F.col("digest").alias("leaf"), "subroot", F.lit(root and root["digest"]).alias("root"), "proof")
