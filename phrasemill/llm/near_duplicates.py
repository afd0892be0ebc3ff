"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents with equal shingle sets form a class, and only classes are
compared.  Bands of a MinHash signature bring similar classes together.  Of a
candidate pair, the signatures are compared batch by batch; as soon as the
posterior says that the pair reaches the similarity with less than the chosen
miss probability, it is dropped.  Whatever survives is verified on the full
sets.

Only which documents belong together matters, not every pair.  So classes are
first compared with a leader per band, and afterwards only pairs that still
lie in different components.  Large groups of copies thus cost about as many
comparisons as they have members.  Texts that are alike, but not enough to be
linked, still need a comparison for every pair.  In crowded buckets these are made
where the signatures and full sets lie, so that only links are written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from phrasemill.llm.shingles import SHINGLE_WORDS, MinHasher, Shingler
from phrasemill.llm.words import scrambled, slices
from phrasemill.operators.graph import components
from phrasemill.plans.sizing import bounded_for_broadcast
from phrasemill.session import checkpoint_root, short_lived_shuffles

SIMILARITY_PERCENT = 75
FUNCTIONS = 128            # hash functions of a signature
BAND = 4                   # of them in a band; a pair at 0.75 shares none of 32 bands once in 190,000 times
BATCH = 32                 # compared at a time
MISS = 1e-6                # probability of dropping a pair that reaches the similarity
LEADER_ROUNDS = 2
BROADCAST_ROWS = 4_000_000
LEAST_SIDE = 8             # cells on a side of the grid over which pairs are dealt
CELL_NODES = 1000
CELL_SHINGLES = 500_000
CROWD = 32                 # classes from which on a bucket is crowded
PAIRS_AT_ONCE = 20_000
SLICE_BYTES = 2 << 20


def least_matches(percent: int = SIMILARITY_PERCENT, miss: float = MISS) -> dict[int, int]:
    """For each number of hashes compared, the matches a pair needs to go on.

    With every similarity equally likely beforehand, the posterior after m
    matches of n is proportional to s**m * (1-s)**(n-m).
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    enough = grid >= percent / 100
    need = {}
    for n in range(BATCH, FUNCTIONS + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(grid) + (n - m) * np.log1p(-grid)
            weight = np.exp(log - log.max())
            if weight[enough].sum() >= miss * weight.sum():
                need[n] = m
                break
    return need


def with_row_hash(docs: DataFrame) -> DataFrame:
    """(doc_id, text, row_hash): the hash finds a row again, with or without an id."""
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_hash"))


def sketched(docs: DataFrame) -> DataFrame:
    """(doc_id, row_hash, n_shingles, node, signature) per row of ``docs``.

    ``node`` is a hash of the whole shingle set, equal for equal sets, and
    null for a text without words.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, hasher = Shingler(), MinHasher(FUNCTIONS)
        for batch in slices(batches, most=SLICE_BYTES):
            sets, bounds = shingler.sets(batch.column("text"))
            sizes = np.diff(bounds)
            signatures = hasher.signatures(sets, bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_hash"), pa.array(sizes.astype(np.int64)),
                 pa.array(set_hashes(sets, bounds), mask=sizes == 0),
                 pa.array([row.tobytes() for row in signatures], pa.binary())],
                ["doc_id", "row_hash", "n_shingles", "node", "signature"])

    return with_row_hash(docs).mapInArrow(
        sketch, f"doc_id {id_type}, row_hash long, n_shingles long, node long, signature binary")


def set_hashes(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit hash per set, from the sum of its mixed members and its size."""
    sums = np.append(np.uint64(0), np.cumsum(scrambled(sets ^ np.uint64(0x5851F42D4C957F2D))))
    return scrambled(np.diff(sums[bounds]) + np.diff(bounds).astype(np.uint64)).astype(np.int64)


def shared_bands(classes: DataFrame) -> DataFrame:
    """(bucket, band, node, n_shingles, weight): the bands of each class that other
    classes have as well.  A class that shares many has a large weight."""
    width = 4 * BAND
    hashes = F.array(*(F.xxhash64(F.lit(n), F.substring("signature", width * n + 1, width))
                       for n in range(FUNCTIONS // BAND)))
    rows = classes.select("node", "n_shingles", F.posexplode(hashes).alias("band", "bucket"))
    size = F.count(F.lit(1)).over(Window.partitionBy("bucket"))
    shared = rows.withColumn("size", size).where("size > 1").checkpoint()
    weights = shared.groupBy("node").agg(F.sum("size").alias("weight"))
    return shared.join(weights, "node").select("bucket", "band", "node", "n_shingles", "weight")


def leader_pairs(members: DataFrame, central: bool) -> DataFrame:
    """(a, b): each class with its buckets' leaders, where their components differ.

    The most central class leads first, as copies tend to be closest to it;
    a second round draws leaders at random.
    """
    draw = F.xxhash64("node", F.lit("leader"))
    ranked = F.struct((-F.col("weight") if central else F.lit(0)).alias("rank"), draw.alias("draw"),
                      "node", "component")
    led = members.withColumn("lead", F.min(ranked).over(Window.partitionBy("bucket")))
    return led.where("component <> lead.component").select(F.col("node").alias("a"), F.col("lead.node").alias("b"))


def divided_buckets(members: DataFrame) -> DataFrame:
    """The ``members`` of buckets with several components, with the bucket's ``size``."""
    span = Window.partitionBy("bucket")
    return members.withColumn("low", F.min("component").over(span)).withColumn("high", F.max("component").over(span)) \
        .withColumn("size", F.count(F.lit(1)).over(span)).where("low < high") \
        .select("bucket", "band", "node", "component", "n_shingles", "size")


def remaining_pairs(members: DataFrame, percent: int) -> DataFrame:
    """(a, b): the pairs that share a bucket, lie in different components and
    are close enough in size to reach the similarity."""
    other = members.select("bucket", F.col("node").alias("b"), F.col("component").alias("other"),
                           F.col("n_shingles").alias("shingles"))
    alike = (100 * F.col("shingles") >= percent * F.col("n_shingles")) & \
        (100 * F.col("n_shingles") >= percent * F.col("shingles"))
    return members.join(other, "bucket").where((F.col("component") < F.col("other")) & alike) \
        .select(F.col("node").alias("a"), "b")


def crowded_pairs(members: DataFrame, signatures: DataFrame, percent: int, sets: DataFrame | None = None) -> DataFrame:
    """(a, b): the ``remaining_pairs`` of crowded buckets that their signatures don't rule out.

    A bucket's classes are dealt into blocks of about ``CELL_NODES`` classes or
    ``CELL_SHINGLES`` shingles, and each two blocks meet in a group of their own.  A pair
    is judged in its first shared band.

    With the classes' full shingle ``sets`` (node, value), pairs are verified there too.
    Then only links are returned, and of these no more than join a group's components.
    """
    need = least_matches(percent)
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda n: F.struct(
        F.least("block", n).alias("row"), F.greatest("block", n).alias("column")))
    extent = F.greatest(F.col("size") / CELL_NODES, F.sum("n_shingles").over(Window.partitionBy("bucket")) / CELL_SHINGLES)
    values = signatures.select("node", "signature")
    dealt = members.withColumn("blocks", F.ceil(extent).cast("int")) \
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")) \
        .select("bucket", "band", "node", "component", "n_shingles", "block", F.inline(cells)) \
        .join(values if sets is None else values.join(sets, "node"), "node")

    def compared(held: pd.DataFrame) -> pd.DataFrame:
        table = np.frombuffer(b"".join(held["signature"]), np.uint32).reshape(-1, FUNCTIONS)
        node, component, size, block = (held[c].to_numpy() for c in ("node", "component", "n_shingles", "block"))
        row, column, band = (held[c].iloc[0] for c in ("row", "column", "band"))
        full = ShingleSets(held["value"]) if "value" in held else None
        left, right = np.flatnonzero(block == row), np.flatnonzero(block == column)
        component = component.copy()
        found = [np.empty((0, 2), np.int64)]
        step = max(1, PAIRS_AT_ONCE // max(1, len(right)))
        for start in range(0, len(left), step):
            some = left[start:start + step, None]
            apart = (component[some] != component[right]) & ((row != column) | (some < right))
            alike = (100 * size[some] >= percent * size[right]) & (100 * size[right] >= percent * size[some])
            a, b = np.nonzero(apart & alike)
            a, b = some[a, 0], right[b]
            likely = still_likely(table, a, b, need)
            a, b = a[likely], b[likely]
            shared = (table[a] == table[b]).reshape(-1, FUNCTIONS // BAND, BAND).all(2)
            first = shared.argmax(1) == band
            a, b = a[first], b[first]
            if full:
                similar = full.similar(a, b, percent)
                a, b = a[similar], b[similar]
                new = joining(component, a, b)
                a, b = a[new], b[new]
            found.append(np.stack([node[a], node[b]], 1))
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    return dealt.groupBy("bucket", "row", "column").applyInPandas(compared, "a long, b long")


def joining(component: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Which links join two components; ``component`` is brought up to date."""
    out = np.zeros(len(first), bool)
    for n, (a, b) in enumerate(zip(first, second)):
        if component[a] != component[b]:
            out[n] = True
            component[component == component[b]] = component[a]
    return out


def pairs_where(pairs: DataFrame, values: DataFrame,
                holds: Callable[[list[bytes], np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """The ``pairs`` (a, b) of nodes for whose ``values`` (node, value) a test holds.

    Pairs are dealt over a grid of cells, by a hash of either end, and a value is
    sent once to each cell that needs it, however many pairs it has there.  Two
    places make one cell in either order, which halves the copies of a value.  The
    grid grows with the nodes, so a cell holds about ``CELL_NODES`` a side.
    ``holds`` gets a cell's values and each pair's two positions in them.
    """
    pairs = pairs.checkpoint()
    ends = F.explode(F.array("a", "b")).alias("node")
    side = LEAST_SIDE + pairs.select(ends).agg(F.approx_count_distinct("node")).first()[0] // CELL_NODES
    place = [F.pmod(F.xxhash64(end), F.lit(side)) for end in ("a", "b")]
    dealt = pairs.withColumn("cell", F.least(*place) * side + F.greatest(*place))
    held = dealt.select(F.col("cell").alias("at"), ends).distinct().join(values, "node")

    def tested(pairs: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
        index = pd.Index(values["node"])
        first, second = index.get_indexer(pairs["a"]), index.get_indexer(pairs["b"])
        return pairs.loc[holds(values["value"].tolist(), first, second), ["a", "b"]]

    return dealt.groupBy("cell").cogroup(held.groupBy("at")).applyInPandas(tested, "a long, b long")


def still_likely(table: np.ndarray, first: np.ndarray, second: np.ndarray, need: dict[int, int]) -> np.ndarray:
    """Whether each pair of rows of ``table`` has the matches it needs after every batch of hashes."""
    out = np.zeros(len(first), bool)
    for start in range(0, len(first), PAIRS_AT_ONCE):
        a, b = first[start:start + PAIRS_AT_ONCE], second[start:start + PAIRS_AT_ONCE]
        alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
        for upto, least in need.items():
            part = slice(upto - BATCH, upto)
            matches[alive] += (table[a[alive], part] == table[b[alive], part]).sum(1)
            alive = alive[matches[alive] >= least]
        out[start + alive] = True
    return out


def likely_pairs(pairs: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """The pairs that sequential comparison of their signatures doesn't rule out."""
    need = least_matches(percent)

    def likely(signatures: list[bytes], first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return still_likely(np.frombuffer(b"".join(signatures), np.uint32).reshape(-1, FUNCTIONS), first, second, need)

    ordered = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    return pairs_where(ordered, signatures.select("node", F.col("signature").alias("value")), likely)


class ShingleSets:
    """Full shingle sets, numbered for fast counts of what two of them share."""

    def __init__(self, sets: Iterable[bytes]):
        parts = [np.frombuffer(part, np.uint64) for part in sets]
        self.bounds = np.cumsum([0, *map(len, parts)])
        shingles, self.members = np.unique(np.concatenate(parts), return_inverse=True)
        self.marked = np.zeros(len(shingles), bool)

    def similar(self, first: np.ndarray, second: np.ndarray, percent: int) -> np.ndarray:
        """Whether each pair of sets reaches the similarity."""
        out, order = np.zeros(len(first), bool), np.argsort(first)
        for pairs in np.split(order, np.flatnonzero(np.diff(first[order])) + 1) if len(order) else ():
            one, others = first[pairs[0]], second[pairs]
            own = self.members[self.bounds[one]:self.bounds[one + 1]]
            sizes = self.bounds[others + 1] - self.bounds[others]
            starts = np.cumsum(sizes) - sizes
            at = np.arange(sizes.sum()) + np.repeat(self.bounds[others] - starts, sizes)
            self.marked[own] = True
            shared = np.add.reduceat(self.marked[self.members[at]], starts, dtype=np.int64)
            self.marked[own] = False
            out[pairs] = 100 * shared >= percent * (len(own) + sizes - shared)
        return out


def shingle_sets(nodes: DataFrame, docs: DataFrame, classes: DataFrame) -> DataFrame:
    """(node, value): the full shingle sets of the classes ``nodes``."""
    wanted = classes.join(nodes, "node").select("row_hash").checkpoint()
    # Few texts are wanted; where their hashes can be broadcast, no other text is moved.
    wanted = bounded_for_broadcast(wanted, BROADCAST_ROWS) or wanted
    texts = with_row_hash(docs).join(wanted, "row_hash", "left_semi")

    def collected(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, seen = Shingler(), set()
        for batch in slices(batches, most=SLICE_BYTES):
            # Copies without an id share their hash; one of them is enough.
            fresh = [key not in seen and not seen.add(key) for key in batch.column("row_hash").to_pylist()]
            sets, bounds = shingler.sets(batch.filter(pa.array(fresh, pa.bool_())).column("text"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(set_hashes(sets, bounds)),
                 pa.array([sets[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())], ["node", "value"])

    return texts.mapInArrow(collected, "node long, value binary").dropDuplicates(["node"])


def verified_links(pairs: DataFrame, docs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""

    def similar(shingles: list[bytes], first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return ShingleSets(shingles).similar(first, second, percent)

    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return pairs_where(pairs, shingle_sets(nodes, docs, classes), similar)


def joined_classes(classes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """(node, component) of the classes that share a band with others."""
    bands = shared_bands(classes).checkpoint()
    groups = bands.select("node").distinct().withColumn("component", F.col("node"))
    for turn in range(LEADER_ROUNDS + 1):
        members = bands.join(groups, "node")
        if turn < LEADER_ROUNDS:
            likely = likely_pairs(leader_pairs(members, turn == 0), classes, percent)
        else:
            members = divided_buckets(members).checkpoint()
            likely = likely_pairs(remaining_pairs(members.where(F.col("size") < CROWD), percent), classes, percent)
        found = verified_links(likely.checkpoint(), docs, classes, percent)
        if turn == LEADER_ROUNDS:
            crowded = members.where(F.col("size") >= CROWD)
            sets = shingle_sets(crowded.select("node").distinct(), docs, classes)
            found = found.union(crowded_pairs(crowded, classes, percent, sets))
        found = found.checkpoint()
        if found.isEmpty():
            continue
        # Only the components found so far are joined further, which takes few rounds.
        ends = found.join(groups.select(F.col("node").alias("a"), F.col("component").alias("first")), "a") \
            .join(groups.select(F.col("node").alias("b"), F.col("component").alias("second")), "b")
        joined = components(ends.select(F.col("first").alias("a"), F.col("second").alias("b")))
        groups = groups.join(joined.select(F.col("node").alias("component"), F.col("component").alias("joined")), "component", "left") \
            .select("node", F.coalesce("joined", "component").alias("component")).checkpoint()
    return groups


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) by near-duplicate texts.

    Two documents are linked when the Jaccard similarity of their sets of
    five-word shingles is at least ``percent`` / 100, and grouped when a chain of
    links joins them.  Returns one row per input row: doc_id, n_shingles,
    component_id (the group's smallest doc_id) and kept (whether it is that
    one).

    Null and empty texts, and those of white space alone, are groups of their
    own.  Rows without a doc_id can't stand for a group unless no row of it
    has one.  Of rows that repeat an id and a text, all have the same answer.
    Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    with short_lived_shuffles(docs.sparkSession):
        rows = sketched(docs).checkpoint()
        classes = rows.where("node IS NOT NULL").groupBy("node") \
            .agg(F.min("doc_id").alias("doc_id"), F.min("row_hash").alias("row_hash"), F.any_value("n_shingles").alias("n_shingles"),
                 F.any_value("signature").alias("signature")).checkpoint()
        groups = joined_classes(classes, docs, percent)
    named = classes.select("node", "doc_id").join(groups, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    first = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(first, "component").select("node", "component_id")
    return rows.select("doc_id", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
