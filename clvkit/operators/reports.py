"""Tables behind the charts and the dashboard.

Histograms use equal-width bins over ``[lo, hi]`` with edges
``lo + i * (hi - lo) / bins`` (the last edge is ``hi``); bins are half-open
except the last, and a constant series is widened to ``min - 0.5 .. max +
0.5``.  A value is placed by arithmetic and then checked against the edges, so
it always lies inside the edges reported for its bin.  Counts are one
aggregation; empty bins come from a bin grid per group (the bounds table has
one row, or one per strategic segment, so broadcasting it is safe).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clvkit.operators.quantiles import exact_medians, exact_quantiles, exact_quantiles_of

#: Charts mark the median and end at the 95th percentile.
ENDS = (0.5, 0.95)


def _edge(lo: Column, hi: Column, i: Column, bins: int) -> Column:
    return F.when(i >= bins, hi).otherwise(i.cast("double") * ((hi - lo) / F.lit(float(bins))) + lo)


def equal_width_histogram(values: DataFrame, value_col: str, bins: int, groups: list[str] | None = None) -> DataFrame:
    """Rows ``(*groups, bin, lo, hi, customers)`` for bins 1..``bins``, empty bins as 0."""
    groups = groups or []
    v = F.col(value_col).cast("double")
    data = values.select(*groups, v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    raw = data.groupBy(*groups).agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"))
    same = F.col("lo0") == F.col("hi0")
    bounds = F.broadcast(
        raw.select(
            *groups,
            F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("b_lo"),
            F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("b_hi"),
        )
    )
    joined = data.join(bounds, groups, "inner") if groups else data.crossJoin(bounds)
    lo, hi = F.col("b_lo"), F.col("b_hi")
    guess = F.floor((F.col("v") - lo) * (F.lit(float(bins)) / (hi - lo))).cast("int")
    i0 = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    placed = joined.withColumn("i0", i0)
    i = F.col("i0")
    fixed = (
        F.when(F.col("v") < _edge(lo, hi, i, bins), i - 1)
        .when((i < bins - 1) & (F.col("v") >= _edge(lo, hi, i + 1, bins)), i + 1)
        .otherwise(i)
    )
    counts = placed.groupBy(*groups, (fixed + 1).alias("bin")).agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    grid = bounds.select(*groups, "b_lo", "b_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (
        grid.join(counts, groups + ["bin"], "left")
        .select(
            *groups,
            F.col("bin").cast("int").alias("bin"),
            _edge(lo, hi, F.col("bin") - 1, bins).alias("lo"),
            _edge(lo, hi, F.col("bin"), bins).alias("hi"),
            F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
        )
        .orderBy(*groups, "bin")
    )


@dataclass(frozen=True)
class ChartEnds:
    """Medians and 95th percentiles of both values, and of actual and predicted purchases together."""

    simple: tuple[float | None, float | None] = (None, None)
    model: tuple[float | None, float | None] = (None, None)
    purchases: float | None = None


def chart_ends(predictions: DataFrame, holdout: DataFrame) -> ChartEnds:
    """Everything that the charts need to know about quantiles, from one search."""
    purchases = _pooled_purchases(holdout)
    values = predictions.select("simple_clv_npv", "bgnbd_clv").unionByName(purchases, allowMissingColumns=True)
    found = exact_quantiles_of(
        values,
        {"simple_clv_npv": (F.col("simple_clv_npv"), ENDS), "bgnbd_clv": (F.col("bgnbd_clv"), ENDS), "value": (F.col("value"), ENDS[1:])},
    )
    return ChartEnds(tuple(found["simple_clv_npv"]), tuple(found["bgnbd_clv"]), found["value"][0])


def clv_histogram(predictions: DataFrame, bins: int = 50, ends: ChartEnds | None = None) -> DataFrame:
    """Model-value histogram up to its 95th percentile, with uncapped mean and median."""
    median, cap = ends.model if ends else exact_quantiles(predictions, "bgnbd_clv", ENDS)
    kept = predictions.where(F.col("bgnbd_clv") <= F.lit(cap)) if cap is not None else predictions.limit(0)
    mean = F.broadcast(predictions.agg(F.avg("bgnbd_clv").alias("mean_clv")))
    return (
        equal_width_histogram(kept, "bgnbd_clv", bins)
        .crossJoin(mean)
        .withColumn("median_clv", F.lit(median).cast("double"))
        .orderBy("bin")
    )


def alive_histogram(predictions: DataFrame, bins: int = 40) -> DataFrame:
    """Alive-probability histogram over its observed range."""
    return equal_width_histogram(predictions, "prob_alive", bins)


def alive_histogram_by_segment(predictions: DataFrame, bins: int = 30) -> DataFrame:
    """Alive-probability histogram within each segment over the segment's own range."""
    return equal_width_histogram(predictions, "prob_alive", bins, ["strategic_segment"])


def _valid_pairs(scores: DataFrame) -> DataFrame:
    a = F.col("actual_future_purchases").cast("double")
    p = F.col("predicted_purchases").cast("double")
    return scores.where(a.isNotNull() & p.isNotNull() & ~F.isnan(a) & ~F.isnan(p)).select(
        "customer_id", a.alias("actual"), p.alias("predicted")
    )


def _pooled_purchases(scores: DataFrame) -> DataFrame:
    return _valid_pairs(scores).select(F.explode(F.array("actual", "predicted")).alias("value"))


def purchase_histogram(scores: DataFrame, ends: ChartEnds | None = None) -> DataFrame:
    """Actual and predicted purchases in unit bins k = 0..m, m the pooled 95th percentile."""
    pairs = _valid_pairs(scores)
    q = ends.purchases if ends else exact_quantiles(_pooled_purchases(scores), "value", ENDS[1:])[0]
    long = pairs.select(
        F.explode(
            F.array(
                F.struct(F.lit("actual").alias("series"), F.col("actual").alias("value")),
                F.struct(F.lit("predicted").alias("series"), F.col("predicted").alias("value")),
            )
        ).alias("s")
    ).select("s.series", "s.value")
    means = long.groupBy("series").agg(F.avg("value").alias("series_mean"))
    series = F.broadcast(
        pairs.sparkSession.createDataFrame([("actual",), ("predicted",)], "series STRING")
    )
    if q is None:
        return series.join(means, "series", "left").select(
            "series", F.lit(None).cast("int").alias("k"), F.lit(0).cast("bigint").alias("customers"), "series_mean"
        ).limit(0)
    m = int(q // 1) if q >= 0 else int(-((-q) // 1))
    v = F.col("value")
    in_range = (v >= F.lit(-0.5)) & (v <= F.lit(m + 0.5))
    k = F.least(F.floor(v + F.lit(0.5)), F.lit(m)).cast("int")
    counts = long.where(in_range).groupBy("series", k.alias("k")).agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    grid = series.crossJoin(
        F.broadcast(pairs.sparkSession.range(0, m + 1).select(F.col("id").cast("int").alias("k")))
    )
    return (
        grid.join(counts, ["series", "k"], "left")
        .join(F.broadcast(means), "series", "left")
        .select("series", "k", F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"), "series_mean")
        .orderBy("series", "k")
    )


def validation_points(scores: DataFrame) -> DataFrame:
    """(actual, predicted) per customer and the diagonal's bound."""
    pairs = _valid_pairs(scores)
    bound = F.broadcast(pairs.agg(F.greatest(F.max("actual"), F.max("predicted")).alias("bound")))
    return pairs.crossJoin(bound)


def model_comparison_points(predictions: DataFrame, ends: ChartEnds | None = None) -> DataFrame:
    """(segment, simple, model) per customer and the smaller 95th percentile."""
    if ends:
        highest = [ends.simple[1], ends.model[1]]
    else:
        found = exact_quantiles_of(predictions, {c: (F.col(c), ENDS[1:]) for c in ("simple_clv_npv", "bgnbd_clv")})
        highest = [end for (end,) in found.values()]
    bound = None if None in highest else min(highest)
    return predictions.select(
        "customer_id", "strategic_segment", "simple_clv_npv", "bgnbd_clv", F.lit(bound).cast("double").alias("diag_bound")
    )


def segment_matrix_points(predictions: DataFrame, medians: tuple[float | None, float | None] | None = None) -> DataFrame:
    """Each customer's two values, both medians and the size of its segment."""
    if medians is None:
        medians = exact_medians(predictions, "simple_clv_npv", "bgnbd_clv")
    sizes = F.broadcast(
        predictions.groupBy("strategic_segment").agg(F.count(F.lit(1)).cast("bigint").alias("segment_customers"))
    )
    return predictions.select("customer_id", "strategic_segment", "simple_clv_npv", "bgnbd_clv").join(
        sizes, "strategic_segment", "inner"
    ).select(
        "customer_id",
        "strategic_segment",
        "simple_clv_npv",
        "bgnbd_clv",
        F.lit(medians[0]).cast("double").alias("median_simple"),
        F.lit(medians[1]).cast("double").alias("median_model"),
        "segment_customers",
    )


def top_customers(predictions: DataFrame, k: int = 20, short: bool = False) -> DataFrame:
    """The ``k`` highest model values; ties by customer id; NULL never ranks.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged once
    (TakeOrderedAndProject); the rank window then runs over ``k`` rows only.
    """
    v = F.col("bgnbd_clv")
    top = (
        predictions.where(v.isNotNull() & ~F.isnan(v))
        .select("customer_id", "bgnbd_clv", "strategic_segment")
        .orderBy(F.desc("bgnbd_clv"), F.asc("customer_id"))
        .limit(k)
    )
    if short:
        label = F.concat(F.lit("C-"), F.substring(F.col("customer_id"), -4, 4))
        label = F.when(F.length("customer_id") <= 4, F.concat(F.lit("C-"), F.col("customer_id"))).otherwise(label)
    else:
        label = F.concat(F.lit("Customer "), F.col("customer_id"))
    rank = F.row_number().over(Window.orderBy(F.desc("bgnbd_clv"), F.asc("customer_id")))
    return top.select(
        rank.cast("int").alias("rank"), "customer_id", label.alias("label"), "bgnbd_clv", "strategic_segment"
    ).orderBy("rank")


def dashboard_kpis(predictions: DataFrame, metrics: DataFrame) -> DataFrame:
    """Customers, mean and total value, mean alive probability, MAE and correlation."""
    head = predictions.agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.avg("bgnbd_clv").alias("avg_clv"),
        F.sum("bgnbd_clv").alias("portfolio_clv"),
        F.avg("prob_alive").alias("avg_prob_alive"),
    )
    return head.crossJoin(F.broadcast(metrics.select("mae", "correlation")))
