"""Merkle manifest of a dataset: one hash that vouches for every row.

Each row is hashed to a leaf.  The leaves of a group, in order, are hashed in
runs of two to parents, these again, and so on up to the group's root; the
groups' roots are hashed to the root of the dataset in the same way.  A row with
the siblings on its way up proves that it belongs to the dataset unchanged.

The levels are built with window functions.  A node stands on the row of its
first leaf.  At each level, lag and lead columns of a fixed offset supply the
siblings, masked by the node's slot in its run and by the length of the run, and
rows that hold a first child hash the parent.  Leaves are handled in blocks of
``2 ** LEVELS``, so one partitioning serves that many levels and no group, however
large, is one task.  The blocks' tops are the leaves of the next round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasemill.plans.sizing import bounded_for_broadcast
from phrasemill.session import checkpoint_root

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
LEVELS = 10
BROADCAST_ROWS = 200_000
PATH = "array<struct<before: string, after: string>>"


def digest_of(*parts: Column) -> Column:
    """SHA-256 of the parts one after the other, as lower-case hex text."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: Column) -> Column:
    """A row's leaf: the hash of each column as ``-`` if null, else as its number
    of UTF-8 bytes, ``:`` and its text."""
    texts = [c.cast("string") for c in columns]
    return digest_of(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                       for t in texts])


def placed_leaves(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place`` (from 0, by ``order``) in each ``tree``, and the tree's ``size``.

    The sorted rows are checkpointed, and the rows of each tree counted in each
    of their partitions.
    """
    rows = leaves.orderBy("tree", *order).withColumns(
        {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}).checkpoint()
    tree = Window.partitionBy("tree")
    parts = rows.groupBy("tree", "_part").agg(F.count("*").alias("_n"), F.min("_id").alias("_first")) \
        .select("tree", "_part", (F.sum("_n").over(tree.orderBy("_part")) - F.col("_n") - F.col("_first")).alias("_shift"),
                F.sum("_n").over(tree).alias("size"))
    parts = bounded_for_broadcast(parts, BROADCAST_ROWS) or parts
    return rows.join(parts, ["tree", "_part"]).withColumn("place", F.col("_id") + F.col("_shift")) \
        .drop("_part", "_id", "_shift")


def climbed(nodes: DataFrame, levels: int) -> DataFrame:
    """Hash up to ``levels`` levels of each tree in ``nodes`` (tree, place, size, digest, ...).

    Adds ``block``, ``top`` (on each block's first row, the hash of the block) and
    ``path``: for each level that was hashed, what goes before and after the node.
    """
    place, size = F.col("place"), F.col("size")
    block = Window.partitionBy("tree", "block").orderBy("place")
    rows = nodes.withColumn("block", F.shiftright("place", LEVELS)).withColumn("node0", F.col("digest"))
    for level in range(levels):
        step, node = 1 << level, F.col(f"node{level}")
        rows = rows.withColumns({"before": F.lag(node, step).over(block), "after": F.lead(node, step).over(block)})
        second = place.bitwiseAND(F.lit(step)) != 0
        hashed = size > step  # else the tree is one node by now
        sibling = F.when(node.isNull(), None).when(second, F.col("before")).otherwise(F.coalesce("after", F.lit("")))
        parent = F.when(~hashed, node).when(~second, digest_of(node, F.coalesce("after", F.lit(""))))
        rows = rows.withColumns({f"sibling{level}": sibling, f"node{level + 1}": F.when(node.isNotNull(), parent)}) \
            .drop("before", "after", f"node{level}")
    # Each leaf takes the siblings of the nodes above it from their first rows.
    steps = []
    for level in range(levels):
        sibling = F.last(f"sibling{level}", ignorenulls=True).over(block)
        second = place.bitwiseAND(F.lit(1 << level)) != 0
        step = F.struct(F.when(second, sibling).otherwise("").alias("before"),
                        F.when(second, "").otherwise(sibling).alias("after"))
        steps.append(F.when(size > (1 << level), step))
    return rows.withColumn("path", F.array_compact(F.array(*steps)).cast(PATH)) \
        .withColumnRenamed(f"node{levels}", "top").drop(*[f"sibling{level}" for level in range(levels)])


def rooted(nodes: DataFrame) -> DataFrame:
    """Add subroot (of the row's tree), root (of all trees) and path (up to the root) to ``nodes``."""
    largest = nodes.agg(F.max("size")).first()[0] or 1
    rows = climbed(nodes, min(LEVELS, (largest - 1).bit_length()))
    tops = rows.where(F.col("top").isNotNull()).select(
        "tree", F.col("block").alias("place"), F.shiftright(F.col("size") + (1 << LEVELS) - 1, LEVELS).alias("size"),
        F.col("top").alias("digest")).checkpoint()
    above = united(tops) if largest <= 1 << LEVELS else rooted(tops)
    above = above.select("tree", F.col("place").alias("block"), "subroot", "root", F.col("path").alias("upper"))
    return rows.join(above, ["tree", "block"]).withColumn("path", F.concat("path", "upper")) \
        .drop("block", "top", "upper")


def united(trees: DataFrame) -> DataFrame:
    """``rooted`` for trees of which only the root is left: they become the leaves of one more tree."""
    if len(trees.select("tree").head(2)) < 2:
        return trees.withColumns({"subroot": F.col("digest"), "root": F.col("digest"), "path": F.array().cast(PATH)})
    groups = trees.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    return rooted(placed_leaves(groups, ["name"])) \
        .select(F.col("name").alias("tree"), F.lit(0).alias("place"), F.col("digest").alias("subroot"), "root", "path")


def build_manifest(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """The proofs of all ``leaves`` (``group``, ``order``, leaf, ...).

    Leaves of a group stand in ascending order of ``order`` (nulls first, equal
    ones by their hash), groups in bytewise order of their names, the null group
    first.  Returns the columns of ``leaves`` as a struct ``row`` with subroot (of
    the group), root (of the dataset) and path: the hashes to put before and after
    the node at each level, from the leaf to the root.  Repeated rows are leaves of
    their own.  An empty table has no rows and no root.
    """
    checkpoint_root(leaves.sparkSession)
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    hashed = leaves.select(F.struct("*").alias("row"), name.alias("tree"), F.col(order).alias("key"),
                           F.col("leaf").alias("digest")).checkpoint()
    return rooted(placed_leaves(hashed, ["key", "digest"])).select("row", "subroot", "root", "path")


def proof_digest(path: Column) -> Column:
    """One hash for all siblings on a path."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step.before, step.after)), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to by its path."""
    return F.aggregate(path, leaf, lambda node, step: digest_of(step.before, node, step.after))


def verify_documents(docs: DataFrame, received: dict[str, str] | None = None) -> DataFrame:
    """Build the manifest of ``docs`` (see ``COLUMNS``) by language, and check copies of its rows.

    ``received`` maps columns to those that hold the values of the copy; the
    others are taken to have arrived unchanged.  Returns doc_id, leaf, subroot,
    root, proof_sha256 (of the siblings), folded_root (what the copy leads to) and
    verified (whether that is the root), one row per input row.  Nulls are
    values like others.  Other columns are ignored.
    """
    received = received or {}
    changed = F.lit(False)
    for column, copy in received.items():
        changed |= ~F.col(column).eqNullSafe(F.col(copy))
    leaf = row_digest(*map(F.col, COLUMNS))
    copied = row_digest(*[F.col(received.get(column, column)) for column in COLUMNS])
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(changed, copied).alias("copied"))
    proofs = build_manifest(leaves, "lang", "doc_id").select("row.*", "subroot", "root", "path")
    return proofs.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                         folded_root(F.coalesce("copied", "leaf"), F.col("path")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
