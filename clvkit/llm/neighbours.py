"""Nearest neighbours by largest inner product along shifted Hilbert curves.

Vectors are projected to a few dimensions, several times, each with its own
directions and shift, and ordered along a Hilbert curve.  Near vectors mostly lie
near each other on some curve.  Spark sorts each curve by range; a query meets the
blocks of rows around its own place on every curve, and the best of all blocks are
merged.  How far a query has to look depends on the vectors.  It is measured: the
true neighbours of some queries are found exactly, and the window is set so wide
that a chosen share of them lies inside.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clvkit.llm.tables import read_table, written

NEIGHBOURS = 20
QUERY_STEP = 20
CURVES = 4
DIMENSIONS = 5
BITS = 12
BLOCK_ROWS = 8192
QUERY_ROWS = 4096
TRIAL_QUERIES = 200
TARGET_RECALL = 0.96
TIE = 1e-9  # scores this close are computed anew before they are ranked


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions of grid cells (rows of non-negative integers) along a Hilbert curve."""
    x = cells.astype(np.uint64).T.copy()
    n, one = len(x), np.uint64(1)
    for level in range(bits - 1, 0, -1):
        top, low = np.uint64(1 << level), np.uint64((1 << level) - 1)
        for i in range(n):
            high = (x[i] & top) != 0
            swap = np.where(high, np.uint64(0), (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            if i:
                x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> np.uint64(level)) & one, np.uint64((1 << level) - 1), np.uint64(0))
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << one) | ((x[i] >> np.uint64(level)) & one)
    return key.astype(np.int64)


def _curve_keys(vectors: np.ndarray, longest: float, is_query: np.ndarray, curve: int) -> np.ndarray:
    """Keys on one curve.

    A further coordinate brings all rows to the same length, which makes the
    largest inner product the smallest distance; queries are scaled instead.
    """
    norms = np.sqrt((vectors**2).sum(axis=1))
    scaled = vectors / np.where(is_query, norms, longest)[:, None]
    rest = np.where(is_query, 0.0, np.sqrt(np.maximum(0.0, 1 - (norms / longest) ** 2)))
    full = np.column_stack([scaled, rest])
    rng = np.random.default_rng(curve)
    directions = np.linalg.qr(rng.standard_normal((full.shape[1], min(DIMENSIONS, full.shape[1]))))[0]
    width = 4 / math.sqrt(full.shape[1])  # most projections of a unit vector lie within
    place = (full @ directions + width) / (2 * width) + rng.uniform(-0.25, 0.25, directions.shape[1])
    cells = np.clip(place * 2 ** (BITS - 1) + 2 ** (BITS - 2), 0, 2**BITS - 1)
    return hilbert_keys(cells, BITS)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that is finite, whole and not zero."""
    numbers = F.col("embedding").cast("array<double>")
    whole = F.forall(
        numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    return vectors.select("vec_id", numbers.alias("embedding")).where(
        F.col("vec_id").isNotNull()
        & whole
        & F.exists("embedding", lambda x: x != 0)
    )


def _best(scores: np.ndarray, ids: np.ndarray, rows: np.ndarray, query: np.ndarray, own: int, k: int):
    """The k best rows of one query: exact scores, ties to the smaller id."""
    if len(scores) > k + 1:
        near = np.flatnonzero(scores >= np.partition(scores, -k - 1)[-k - 1] - TIE)
    else:
        near = np.arange(len(scores))
    near = near[ids[near] != own]
    exact = (rows[near] * query).sum(axis=1)
    order = np.lexsort((ids[near], -exact))[:k]
    return ids[near][order], exact[order]


def _merge(parts: pd.DataFrame, k: int) -> pd.DataFrame:
    found = pd.DataFrame(
        {"vec_id": np.concatenate(parts["ids"].to_list()), "score": np.concatenate(parts["scores"].to_list())}
    )
    found = found.drop_duplicates("vec_id").sort_values(["score", "vec_id"], ascending=[False, True])
    found = found.head(k)
    return found.assign(query_id=parts["query_id"].iloc[0], rank=np.arange(1, len(found) + 1))


def _placed(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Rows and queries with their rank on every curve, as a written table."""
    longest = vectors.agg(F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))).first()[0]
    longest = math.sqrt(longest or 1.0)

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                values, query = np.stack(batch["embedding"]), batch["is_query"].to_numpy()
                for curve in range(CURVES):
                    yield batch.assign(curve=curve, key=_curve_keys(values, longest, query, curve))

    both = vectors.withColumn("is_query", F.lit(False)).unionByName(
        queries.withColumn("is_query", F.lit(True))
    )
    keyed = both.mapInPandas(
        keys, "vec_id long, embedding array<double>, is_query boolean, curve int, key long"
    )
    order = ["curve", "key", "vec_id", "is_query"]
    ordered = written(
        keyed.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id()),
        "curves",
    ).withColumn("part", F.shiftright("place", 33))
    before = Window.partitionBy("curve").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ordered.groupBy("curve", "part")
        .agg(F.count("*").alias("n"), F.min("place").alias("first"))
        .select("curve", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    )
    return ordered.join(starts, ["curve", "part"]).select(
        "vec_id", "embedding", "is_query", "curve", (F.col("place") + F.col("shift")).alias("rank")
    )


def _window(vectors: DataFrame, queries: DataFrame, placed: DataFrame, k: int) -> int:
    """Ranks to look ahead and back so that the target share of true neighbours is met."""
    trial = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRIAL_QUERIES).toPandas()
    own, wanted = trial["vec_id"].to_numpy(), np.stack(trial["embedding"])

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            rows, ids = np.stack(batch["embedding"]), batch["vec_id"].to_numpy()
            found = [_best(s, ids, rows, q, i, k) for s, q, i in zip(wanted @ rows.T, wanted, own)]
            yield pd.DataFrame({"query_id": own, "ids": [f[0] for f in found], "scores": [f[1] for f in found]})

    true = (
        vectors.mapInPandas(nearest, "query_id long, ids array<long>, scores array<double>")
        .groupBy("query_id")
        .applyInPandas(
            lambda parts: _merge(parts, k), "query_id long, rank int, vec_id long, score double"
        )
    )
    rows = placed.where("not is_query").select("vec_id", "curve", F.col("rank").alias("row_rank"))
    own_ranks = placed.where("is_query").select(
        F.col("vec_id").alias("query_id"), "curve", F.col("rank").alias("query_rank")
    )
    gaps = (
        true.join(rows, "vec_id")
        .join(own_ranks, ["query_id", "curve"])
        .groupBy("query_id", "vec_id")
        .agg(F.min(F.abs(F.col("row_rank") - F.col("query_rank"))).alias("gap"))
    )
    return int(gaps.agg(F.percentile("gap", TARGET_RECALL)).first()[0] or 0) + 1


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k nearest rows found for each query: query_id, rank, vec_id, score.

    Both inputs have vec_id and embedding.  A query never finds its own id.  Rows
    whose vector is null, zero, or holds nulls or non-finite numbers take no part.
    Of equal vectors only the k + 1 smallest ids can be among the nearest, so others
    are left out before the search.  No usable queries give no rows.
    """
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    rows = usable_vectors(vectors).withColumn("copy", F.row_number().over(copies))
    rows = written(rows.where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    asked = written(usable_vectors(queries).dropDuplicates(["vec_id"]), "queries")
    n_rows, n_asked = rows.count(), asked.count()
    result = "query_id long, rank int, vec_id long, score double"
    if not n_rows or not n_asked:
        return rows.sparkSession.createDataFrame([], result)
    placed = _placed(rows, asked)
    reach = _window(rows, asked, placed, k)

    # Queries that meet one block are dealt to several groups of bounded size.
    deals = math.ceil(n_asked * min(1.0, (2 * reach + BLOCK_ROWS) / n_rows) / QUERY_ROWS)
    last = (n_rows + n_asked) // BLOCK_ROWS
    block = lambda rank: F.floor(rank / BLOCK_ROWS)
    met = placed.withColumn(
        "block",
        F.explode(
            F.when(
                F.col("is_query"),
                F.sequence(
                    F.greatest(block(F.col("rank") - reach), F.lit(0)),
                    F.least(block(F.col("rank") + reach), F.lit(last)),
                ),
            ).otherwise(F.array(block(F.col("rank"))))
        ),
    ).withColumn(
        "deal",
        F.explode(
            F.when(F.col("is_query"), F.array(F.pmod(F.xxhash64("vec_id"), F.lit(deals))))
            .otherwise(F.sequence(F.lit(0).cast("long"), F.lit(deals - 1).cast("long")))
        ),
    )

    def search(group: pd.DataFrame) -> pd.DataFrame:
        is_query = group["is_query"].to_numpy()
        out = {"query_id": [], "ids": [], "scores": []}
        if is_query.any() and not is_query.all():
            values, ids = np.stack(group["embedding"]), group["vec_id"].to_numpy()
            known, known_ids = values[~is_query], ids[~is_query]
            for start in range(0, int(is_query.sum()), 256):
                wanted = values[is_query][start : start + 256]
                own = ids[is_query][start : start + 256]
                for scores, query, one in zip(wanted @ known.T, wanted, own):
                    found = _best(scores, known_ids, known, query, one, k)
                    for name, value in zip(out, (one, *found)):
                        out[name].append(value)
        return pd.DataFrame(out)

    return (
        met.groupBy("curve", "block", "deal")
        .applyInPandas(search, "query_id long, ids array<long>, scores array<double>")
        .groupBy("query_id")
        .applyInPandas(lambda parts: _merge(parts, k), result)
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
