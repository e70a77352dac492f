"""Exact distributed quantiles and quartile tiers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clvkit.operators import quantiles, tiers


def test_quartile_example_with_ties(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 2, 2, 3, 4, 5, 6, 7, 8])], "id INT, v DOUBLE")
    assert quantiles.exact_quantiles(df, "v", [0.25, 0.5, 0.75]) == [2.0, 3.5, 5.75]
    t = tiers.quartile_tiers(df, "v").orderBy("id").select("tier_rank").collect()
    assert [r[0] for r in t] == [1, 1, 1, 1, 2, 3, 3, 4, 4, 4]


@pytest.mark.parametrize("n", [1, 2, 7, 1000])
def test_exact_quantiles_match_numpy(spark, n):
    rng = np.random.default_rng(n)
    vals = np.round(rng.lognormal(3, 1.5, n), 2)
    df = spark.createDataFrame([(float(v),) for v in vals], "v DOUBLE")
    probs = [0.0, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = quantiles.exact_quantiles(df, "v", probs)
    assert got == pytest.approx(list(np.quantile(vals, probs)), rel=1e-12)


def test_selection_rounds_when_brackets_are_large(spark):
    """A tiny local limit forces the sketch-and-count rounds."""
    df = spark.range(20000).select(((F.col("id") * 7919) % 20011).cast("double").alias("v"))
    vals = np.array([r[0] for r in df.collect()])
    got = quantiles.order_statistics(df, "v", [0, 4999, 10000, 19999], accuracy=100)
    srt = np.sort(vals)
    assert got == {0: srt[0], 4999: srt[4999], 10000: srt[10000], 19999: srt[19999]}


def test_columns_share_one_search(spark):
    df = spark.range(9000).select(
        ((F.col("id") * 7919) % 9001).cast("double").alias("a"),
        F.when(F.col("id") % 3 == 0, F.lit(float("nan"))).otherwise(F.col("id") % 10).alias("b"),
        F.lit(None).cast("double").alias("c"),
    )
    pdf = np.array(df.select("a", "b").collect())
    asked = {name: (F.col(name), [0.1, 0.5, 0.95]) for name in "abc"}
    got = quantiles.exact_quantiles_of(df, asked, accuracy=100)
    assert got["a"] == pytest.approx(list(np.quantile(pdf[:, 0], [0.1, 0.5, 0.95])), rel=1e-12)
    assert got["b"] == pytest.approx(list(np.nanquantile(pdf[:, 1], [0.1, 0.5, 0.95])), rel=1e-12)
    assert got["c"] == [None] * 3


def test_empty_and_null_values(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "v DOUBLE")
    assert quantiles.exact_quantiles(df, "v", [0.5]) == [None]


def test_approx_tiers_within_rank_error(spark):
    df = spark.range(5000).select((F.rand(3) * 100).alias("v"))
    out = tiers.approx_quartile_tiers(df, "v").cache()
    vals = np.sort(np.array([r[0] for r in out.select("v").collect()]))
    q = out.select("q1", "q2", "q3").first()
    n = len(vals)
    for p, e in zip((0.25, 0.5, 0.75), q):
        lo = vals[max(int(np.floor((p - 0.01) * n)), 1) - 1]
        hi = vals[min(int(np.ceil((p + 0.01) * n)), n) - 1]
        assert lo <= e <= hi
    bad = out.where((F.col("v") <= F.col("q1")) & (F.col("tier_rank") != 1)).count()
    assert bad == 0
