"""Near-duplicate vectors by cosine, from collisions on many one-dimensional projections.

Vectors are projected on many directions.  On each, only the vectors that lie furthest
out are listed: there a projection tells most about a vector, and vectors that are nearly
parallel are far out together.  Two vectors collide on a direction if both are listed and
the second lies in a window around the first.  Only pairs with enough collisions are
compared in full.  How many are enough, and how wide the window is, follows from pairs
made from the data, with exactly the cosine asked for, of which a chosen share must pass.

A pair with enough collisions shares a set of so many directions.  Vectors meet in such
sets, and each pair counts only in the first of its sets, so links are counted without
ever being listed.  Sets that very many vectors share are dealt to several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clvkit.llm.components import connected_components
from clvkit.llm.tables import join_groups, read_table, written

LEAST_COSINE = 0.95
LISTED = 8  # directions on which a vector is listed
LEAST_DIRECTIONS = 2048
VECTORS_PER_SET = 4  # expected where vectors have no structure; more vectors get more directions
TARGET_RECALL = 0.995
TRIAL_VECTORS = 1000
#: At most so many collisions are asked for: a set of as many directions fits in one number.
MOST_COLLISIONS = 4
TOGETHER = 2048  # vectors of one set that a task compares at once
PAIRS_AT_ONCE = 50_000


@dataclass
class Projections:
    """Directions, the centre they start from, and what makes a pair worth comparing."""

    centre: np.ndarray
    directions: np.ndarray
    collisions: int
    window: float

    def listed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The directions on which each vector lies furthest out, in order, and its places there."""
        places = (vectors - self.centre) @ self.directions.T
        places -= 1e-12 * np.arange(places.shape[1])  # equal places go to the first direction
        k = min(LISTED, places.shape[1])
        far = np.sort(np.argpartition(-places, k - 1, axis=1)[:, :k], axis=1)
        return far, np.take_along_axis(places, far, axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    vectors = vectors / largest
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def calibrate(sample: np.ndarray, cosine: float, n_vectors: int) -> Projections:
    """Projections under which made pairs of exactly ``cosine`` pass with the target recall.

    Vectors of few dimensions are far out on few common directions if there are many, so
    directions are halved until pairs collide often enough.
    """
    rng = np.random.default_rng(0)
    size = sample.shape[1]
    sample = np.tile(sample, (-(-TRIAL_VECTORS // len(sample)), 1))[:TRIAL_VECTORS]
    aside = rng.standard_normal(sample.shape)
    aside -= (aside * sample).sum(axis=1, keepdims=True) * sample
    aside /= np.maximum(np.sqrt((aside**2).sum(axis=1, keepdims=True)), 1e-300)
    partners = cosine * sample + np.sqrt(1 - cosine**2) * aside if size > 1 else sample
    wanted = max(LEAST_DIRECTIONS, (2 * comb(LISTED, 2) * n_vectors / VECTORS_PER_SET) ** 0.5)
    count = 1 << int(np.ceil(np.log2(wanted)))
    while True:
        directions = _unit(rng.standard_normal((count, size)))
        found = Projections(sample.mean(axis=0), directions, 0, 0.0)
        (far, places), (others, other_places) = found.listed(sample), found.listed(partners)
        same = far[:, :, None] == others[:, None, :]
        common = np.sort(same.sum(axis=(1, 2)))
        enough = int(common[int((1 - TARGET_RECALL) * len(common))])
        if enough or count <= LISTED:
            gaps = np.abs(places[:, :, None] - other_places[:, None, :])[same]
            found.collisions = min(max(1, enough), MOST_COLLISIONS)
            found.window = 1.5 * float(gaps.max(initial=0.0)) + 1e-9
            return found
        count //= 2


def _listed(classes: DataFrame, projections: Projections) -> DataFrame:
    """Vectors at unit length, with their directions and places there."""
    shared = classes.sparkSession.sparkContext.broadcast(projections)

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.iloc[start : start + 1024]
                vectors = _unit(np.stack(part["vector"]))
                far, places = shared.value.listed(vectors)
                yield part.assign(vector=list(vectors), far=list(far.astype(np.int32)), places=list(places))

    rows = classes.select("node", "copies", "vector")
    return written(
        rows.mapInPandas(listed, "node long, copies long, vector array<double>, far array<int>, places array<double>"),
        "listed",
    )


def _meeting(listed: DataFrame, projections: Projections) -> DataFrame:
    """Vectors at each set of directions that they share with others: set, tile, deal, whole, node.

    Large sets are dealt.  Every two deals meet in a tile of bounded size, and each deal
    has a tile of its own, which is ``whole``.
    """
    size = len(projections.directions)
    sets = []
    for chosen in combinations(range(min(LISTED, size)), min(projections.collisions, size)):
        key = F.lit(0).cast("long")
        for i in chosen:
            key = key * size + F.col("far")[i]
        sets.append(key)
    keys = written(listed.select("node", F.explode(F.array(*sets)).alias("set")), "sets")
    crowds = keys.groupBy("set").agg(F.count("*").alias("n")).where("n > 1")
    deals = F.ceil(F.col("n") / TOGETHER).cast("int")

    def tile(other: Column) -> Column:
        low, high = F.least("deal", other), F.greatest("deal", other)
        return F.struct((low * F.col("deals") + high).alias("tile"), (low == high).alias("whole"))

    return (
        join_groups(keys, crowds, "set", "node")
        .withColumn("deals", deals)
        .withColumn("deal", F.pmod(F.xxhash64("node"), F.col("deals")).cast("int"))
        .withColumn("t", F.explode(F.transform(F.sequence(F.lit(0), F.col("deals") - 1), tile)))
        .select("set", "t.tile", "deal", "t.whole", "node")
    )


def _links(rows: pd.DataFrame, projections: Projections, cosine: float) -> pd.DataFrame:
    """Compare rows that share a set and tile; rows are sorted by both.

    Returns for each vector with links how many there are (with copies), and a vector
    that those links lead to, the same for all that are connected here.
    """
    vectors, far, places = (np.stack(rows[c]) for c in ("vector", "far", "places"))
    sets, tiles, deals, whole = (rows[c].to_numpy() for c in ("set", "tile", "deal", "whole"))
    copies, nodes = rows["copies"].to_numpy(), rows["node"].to_numpy()
    need, size = min(projections.collisions, far.shape[1]), len(projections.directions)
    count, firsts, seconds = np.zeros(len(rows), np.int64), [], []
    left, step = np.arange(len(rows)), 0
    while len(left):
        step += 1
        left = left[left + step < len(rows)]
        left = left[(sets[left] == sets[left + step]) & (tiles[left] == tiles[left + step])]
        pairs = left[whole[left] | (deals[left] != deals[left + step])]
        for start in range(0, len(pairs), PAIRS_AT_ONCE):
            a = pairs[start : start + PAIRS_AT_ONCE]
            b = a + step
            same = far[a][:, :, None] == far[b][:, None, :]
            common = same.any(axis=2)
            # The pair belongs to the set of its first common directions.
            first = common & (common.cumsum(axis=1) <= need)
            key = np.zeros(len(a), np.int64)
            for i in range(far.shape[1]):
                key = np.where(first[:, i], key * size + far[a, i], key)
            gap = np.abs(places[a][:, :, None] - places[b][:, None, :])
            near = ~(same & first[:, :, None] & (gap > projections.window)).any(axis=(1, 2))
            chosen = np.flatnonzero(near & (key == sets[a]))
            a, b = a[chosen], b[chosen]
            linked = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= cosine
            a, b = a[linked], b[linked]
            np.add.at(count, a, copies[b])
            np.add.at(count, b, copies[a])
            firsts.append(a)
            seconds.append(b)
    a, b = (np.concatenate(p) if p else np.zeros(0, int) for p in (firsts, seconds))
    lowest, before = np.arange(len(rows)), None
    while before is None or (lowest != before).any():
        before = lowest.copy()
        np.minimum.at(lowest, a, before[b])
        np.minimum.at(lowest, b, before[a])
        lowest = lowest[lowest]
    some = np.flatnonzero(count)
    return pd.DataFrame({"node": nodes[some], "links": count[some], "other": nodes[lowest[some]]})


def _compared(met: DataFrame, projections: Projections, cosine: float) -> DataFrame:
    shared = met.sparkSession.sparkContext.broadcast(projections)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None  # the last tile may go on in the next batch
        for batch in batches:
            rows = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            ends = (rows["set"] == rows["set"].iloc[-1]) & (rows["tile"] == rows["tile"].iloc[-1])
            kept, done = rows[ends], rows[~ends]
            if len(done):
                yield _links(done, shared.value, cosine)
        if kept is not None:
            yield _links(kept, shared.value, cosine)

    return (
        met.repartition("set", "tile")
        .sortWithinPartitions("set", "tile", "node")
        .mapInPandas(compare, "node long, links long, other long")
    )


def _is_usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_vectors(vectors: DataFrame, cosine: float = LEAST_COSINE) -> DataFrame:
    """Links between vectors whose cosine is at least ``cosine``, one row per row.

    Returns vec_id, n_links (other rows linked directly), component_id (smallest id that
    links reach) and kept (whether that is its own).  Vectors that are null, zero or hold
    null or non-finite numbers have no links.  Shorter vectors count as ending in zeros.
    Repeated rows are linked like other equal vectors.  Null ids never name a component
    that has another id.  Other columns are not looked at.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    usable = rows.where(_is_usable(F.col("vector")))
    longest = usable.agg(F.max(F.size("vector"))).first()[0] or 0
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vector")))
    usable = usable.withColumn("vector", padded)
    # Equal vectors are searched once; two hashes of 64 bits stand for a vector.
    digest = F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b"))
    classes = usable.groupBy(digest.alias("digest")).agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")
    )
    classes = written(classes.withColumn("node", F.monotonically_increasing_id()), "classes")
    alone = rows.where(~_is_usable(F.col("vector"))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    sample = classes.orderBy("digest").limit(TRIAL_VECTORS).select("vector").toPandas()
    if len(sample):
        found = _linked_classes(classes, calibrate(_unit(np.stack(sample["vector"])), cosine, classes.count()), cosine)
        members = usable.select("vec_id", digest.alias("digest"))
        found = join_groups(members, found, "digest", "vec_id").select("vec_id", "n_links", "component_id")
        alone = found.union(alone)
    return alone.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _linked_classes(classes: DataFrame, projections: Projections, cosine: float) -> DataFrame:
    """For each class of equal vectors: digest, n_links of its members and component_id."""
    listed = _listed(classes, projections)
    found = written(_compared(_meeting(listed, projections).join(listed, "node"), projections, cosine), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    member = (
        classes.drop("vector")
        .join(links, "node", "left")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    member = written(member, "members")
    lowest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return join_groups(member, lowest, "component", "node").select(
        "digest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"
    )


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all embeddings."""
    return link_vectors(read_table(spark, folder, "embeddings"))
