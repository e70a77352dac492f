"""Quartile value tiers.

Edges are the linearly interpolated 0.25, 0.5 and 0.75 quantiles.  A value on
an edge goes to the lower tier, and where edges coincide the lowest matching
tier wins, so equal values always share a tier (unlike ``ntile``).  The exact
edges come from distributed selection; the approximate edges come from one
``percentile_approx`` row broadcast to every customer, fully lazy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clvkit.operators.quantiles import approx_quantile_row, exact_quantiles
from clvkit.settings import TIER_LABELS

QUARTILES = (0.25, 0.5, 0.75)


def tier_rank(value: Column, q1: Column, q2: Column, q3: Column) -> Column:
    """1..4 for Low, Mid, High and Top Value; NULL for a NULL or NaN value."""
    missing = value.isNull() | F.isnan(value)
    return (
        F.when(missing, F.lit(None).cast("int"))
        .when(value <= q1, F.lit(1))
        .when(value <= q2, F.lit(2))
        .when(value <= q3, F.lit(3))
        .otherwise(F.lit(4))
    )


def tier_label(rank: Column) -> Column:
    """The tier name of a 1..4 rank."""
    return F.element_at(F.array(*[F.lit(x) for x in TIER_LABELS]), rank)


def quartile_edges(df: DataFrame, value_col: str) -> list[float | None]:
    """Exact interpolated quartile edges of ``df[value_col]``."""
    return exact_quantiles(df, value_col, QUARTILES)


def with_tiers(df: DataFrame, value_col: str, edges: list[float | None]) -> DataFrame:
    """Add ``clv_segment`` and ``tier_rank`` for fixed edges."""
    q = [F.lit(e).cast("double") for e in edges]
    rank = tier_rank(F.col(value_col), *q)
    return df.withColumn("tier_rank", rank).withColumn("clv_segment", tier_label(F.col("tier_rank")))


def quartile_tiers(df: DataFrame, value_col: str) -> DataFrame:
    """Tier every row of ``df`` by the exact quartiles of ``value_col``.

    Runs the quantile selection jobs; ``df`` should be cached or checkpointed.
    """
    return with_tiers(df, value_col, quartile_edges(df, value_col))


def approx_quartile_tiers(df: DataFrame, value_col: str, accuracy: int = 10_000) -> DataFrame:
    """Tier by approximate quartiles and carry the edges ``q1, q2, q3``.

    ``percentile_approx`` keeps a fixed-size sketch per task; its rank error is
    at most n / ``accuracy`` (0.01% by default).  The one-row edge table is a
    global aggregate, so broadcasting it is safe.
    """
    edges = approx_quantile_row(df, value_col, QUARTILES, accuracy).select(
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("q2"), F.col("q")[2].alias("q3")
    )
    out = df.crossJoin(F.broadcast(edges))
    rank = tier_rank(F.col(value_col), F.col("q1"), F.col("q2"), F.col("q3"))
    return out.withColumn("tier_rank", rank).withColumn("clv_segment", tier_label(F.col("tier_rank")))
