"""End-to-end customer valuation as a chain of DataFrame stages.

* ``prepare_customer_data``: invoice lines to the validation customer summary
  (written as CSV) with input, split and customer-base profiles.
* ``value_simple``: historical-rate value, quartile tiers, tier table.
* ``value_probabilistic``: both model fits, scores, tiers, tier table and
  holdout metrics.
* ``segment_customers``: both valuations on one table, strategic segments,
  portfolio and segment figures with the playbook.
* ``build_report_tables``: the tables behind every chart and the dashboard.
* ``run_clv_analysis``: all of it, writing every output.

Tables read more than once (the customer summary, the scored predictions) are
checkpointed into the session's shared checkpoint folder, so each expensive
stage runs once and a lost executor never re-reads the raw lines.  Both
valuations are computed on the same customer table, so their outputs need no join.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvkit.operators import cleaning, profiles, reports, scoring, segments, simple, split, summary, tiers
from clvkit.operators.fitting import fit_bgnbd, fit_gamma_gamma
from clvkit.operators.params import BGNBDParams, FitResult, GammaGammaParams
from clvkit.session import cut_lineage, spread
from clvkit.settings import DEFAULTS, ValuationSettings
from clvkit.sources import sinks


@dataclass
class Prepared:
    validation: DataFrame
    dataset_profile: DataFrame
    split_profile: DataFrame
    customer_base: DataFrame


def prepare_customer_data(
    lines: DataFrame, out_path: str | None = None, settings: ValuationSettings = DEFAULTS
) -> Prepared:
    """Clean, split, summarise and count holdout purchases; write the summary as CSV.

    The lines are read twice, for the orders and for the input profile.
    """
    orders = cut_lineage(summary.rollup_orders(cleaning.clean_transactions(lines, settings)))
    validation = cut_lineage(spread(summary.validation_from_orders(orders, settings)))
    if out_path:
        sinks.write_csv(validation, out_path)
    return Prepared(
        validation=validation,
        dataset_profile=profiles.dataset_profile(lines, settings),
        split_profile=split.split_profile(orders, settings, F.col("lines")),
        customer_base=profiles.customer_base_profile(validation),
    )


SIMPLE_COLUMNS = [
    "customer_id",
    "n_orders",
    "frequency",
    "recency",
    "tenure",
    "monetary",
    "age_years",
    "orders_per_year",
    "simple_clv",
    "simple_clv_npv",
    "clv_segment",
    "tier_rank",
]


def value_simple(customers: DataFrame, settings: ValuationSettings = DEFAULTS) -> tuple[DataFrame, DataFrame]:
    """(scored customers with tiers, tier table) of the historical-rate value."""
    scored = cut_lineage(simple.simple_clv(customers, settings))
    tiered = tiers.quartile_tiers(scored, "simple_clv_npv").select(*SIMPLE_COLUMNS)
    return tiered, simple.simple_tier_summary(tiered)


MODEL_COLUMNS = [
    "customer_id",
    "frequency",
    "recency",
    "tenure",
    "monetary",
    "prob_alive",
    "predicted_purchases",
    "predicted_avg_value",
    "bgnbd_clv",
    "clv_segment",
    "tier_rank",
]


@dataclass
class Probabilistic:
    scores: DataFrame
    bgnbd_fit: FitResult
    gamma_gamma_fit: FitResult
    tier_summary: DataFrame
    holdout_scores: DataFrame
    metrics: DataFrame
    warnings: list[str] = field(default_factory=list)


def model_tier_summary(tiered: DataFrame) -> DataFrame:
    return simple.tier_summary(
        tiered, "bgnbd_clv", {"avg_prob_alive": "prob_alive", "avg_pred_purchases": "predicted_purchases"}
    )


def fit_models(validation: DataFrame, settings: ValuationSettings = DEFAULTS) -> tuple[FitResult, FitResult, list[str]]:
    """Fit BG/NBD on every customer and Gamma-Gamma on the repeat buyers."""
    bg = fit_bgnbd(validation, settings)
    gg = fit_gamma_gamma(summary.repeat_buyers(validation), settings)
    notes = []
    if gg.params.q <= 1.0:
        notes.append(
            f"fitted Gamma-Gamma q = {gg.params.q:.4f} <= 1: one-time buyers get a negative expected order value"
        )
        warnings.warn(notes[-1], RuntimeWarning, stacklevel=2)
    for fit, name in ((bg, "BG/NBD"), (gg, "Gamma-Gamma")):
        if not fit.converged:
            notes.append(f"{name} fit stopped after {fit.iterations} iterations without converging")
            warnings.warn(notes[-1], RuntimeWarning, stacklevel=2)
    return bg, gg, notes


def value_probabilistic(validation: DataFrame, settings: ValuationSettings = DEFAULTS) -> Probabilistic:
    """Fit both models, score, tier and validate every customer."""
    bg_fit, gg_fit, notes = fit_models(validation, settings)
    bg = bg_fit.params.cols()
    gg = gg_fit.params.cols()
    scored = cut_lineage(scoring.with_model_scores(validation, bg, gg, settings))
    tiered = tiers.quartile_tiers(scored, "bgnbd_clv")
    holdout = scoring.holdout_scores(validation, bg, settings.forecast_days)
    return Probabilistic(
        scores=tiered.select(*MODEL_COLUMNS),
        bgnbd_fit=bg_fit,
        gamma_gamma_fit=gg_fit,
        tier_summary=model_tier_summary(tiered),
        holdout_scores=holdout,
        metrics=scoring.validation_metrics(holdout),
        warnings=notes,
    )


def value_net_of_cancellations(
    orders: DataFrame, bg: BGNBDParams, gg: GammaGammaParams, settings: ValuationSettings = DEFAULTS
) -> DataFrame:
    """Model value of each customer as bought and after cancellations (see ``net_orders``).

    The net columns are NULL for customers who kept too little for a summary.
    """

    def valued(kept: DataFrame) -> DataFrame:
        customers = spread(summary.summary_of_train_orders(kept))
        return scoring.with_model_scores(customers, bg.cols(), gg.cols(), settings)

    net = valued(orders.where("net_units > 0").withColumn("order_value", F.col("net_value"))).select(
        "customer_id",
        F.col("n_orders").alias("net_orders"),
        F.col("monetary").alias("net_monetary"),
        F.col("bgnbd_clv").alias("net_clv"),
    )
    return valued(orders).select("customer_id", "n_orders", "monetary", "bgnbd_clv").join(net, "customer_id", "left")


@dataclass
class Segmented:
    predictions: DataFrame
    medians: tuple[float | None, float | None]
    portfolio: DataFrame
    segment_summary: DataFrame
    segment_counts: DataFrame
    executive_summary: DataFrame


def score_both(
    customers: DataFrame, bg: BGNBDParams, gg: GammaGammaParams, settings: ValuationSettings = DEFAULTS
) -> DataFrame:
    """Simple and model columns on one checkpointed table, with the simple tier."""
    both = scoring.with_model_scores(simple.simple_clv(customers, settings), bg.cols(), gg.cols(), settings)
    both = cut_lineage(both)
    return tiers.quartile_tiers(both, "simple_clv_npv").withColumnRenamed("clv_segment", "simple_segment")


def segment_customers(
    customers: DataFrame,
    bg: BGNBDParams,
    gg: GammaGammaParams,
    actions: DataFrame,
    settings: ValuationSettings = DEFAULTS,
) -> Segmented:
    """Both valuations per customer, strategic segments and the segment reports."""
    both = score_both(customers, bg, gg, settings)
    medians = segments.segment_medians(both)
    predictions = cut_lineage(segments.with_strategic_segments(both, medians).select(*segments.PREDICTION_COLUMNS))
    return Segmented(
        predictions=predictions,
        medians=medians,
        portfolio=segments.portfolio_comparison(predictions),
        segment_summary=segments.segment_summary(predictions, actions),
        segment_counts=segments.segment_counts(predictions),
        executive_summary=segments.executive_summary(predictions, actions),
    )


def build_report_tables(predictions: DataFrame, holdout: DataFrame, metrics: DataFrame) -> dict[str, DataFrame]:
    """Every table behind the charts and the dashboard, by name."""
    ends = reports.chart_ends(predictions, holdout)
    return {
        "clv_histogram": reports.clv_histogram(predictions, 50, ends),
        "clv_histogram_dashboard": reports.clv_histogram(predictions, 40, ends),
        "segment_value_share": segments.segment_value_share(predictions),
        "model_comparison_points": reports.model_comparison_points(predictions, ends),
        "alive_histogram": reports.alive_histogram(predictions, 40),
        "alive_histogram_by_segment": reports.alive_histogram_by_segment(predictions, 30),
        "validation_points": reports.validation_points(holdout),
        "purchase_histogram": reports.purchase_histogram(holdout, ends),
        "segment_matrix_points": reports.segment_matrix_points(predictions, (ends.simple[0], ends.model[0])),
        "segment_counts": segments.segment_counts(predictions),
        "top_customers": reports.top_customers(predictions, 20),
        "top_customers_short": reports.top_customers(predictions, 10, short=True),
        "dashboard_kpis": reports.dashboard_kpis(predictions, metrics),
    }


@dataclass
class RunOutputs:
    predictions: DataFrame
    paths: dict[str, str]
    notes: list[str]


def run_clv_analysis(
    lines: DataFrame, actions: DataFrame, out_dir: str, settings: ValuationSettings = DEFAULTS
) -> RunOutputs:
    """Raw lines to written predictions, executive summary, report tables and fits.

    Every output under ``out_dir`` is replaced on each run.
    """
    out = out_dir.rstrip("/")
    paths: dict[str, str] = {}
    prepared = prepare_customer_data(lines, f"{out}/customer_summary", settings)
    paths["customer_summary"] = f"{out}/customer_summary"
    validation = prepared.validation
    bg_fit, gg_fit, notes = fit_models(validation, settings)
    seg = segment_customers(validation, bg_fit.params, gg_fit.params, actions, settings)
    preds = seg.predictions
    holdout = scoring.holdout_scores(validation, bg_fit.params.cols(), settings.forecast_days)
    holdout = cut_lineage(holdout)
    metrics = scoring.validation_metrics(holdout)
    spark = lines.sparkSession
    paths["predictions"] = f"{out}/predictions"
    sinks.write_csv(preds, paths["predictions"])
    tables = {
        "portfolio_comparison": seg.portfolio,
        "segment_summary": seg.segment_summary,
        "executive_summary": seg.executive_summary,
        "bgnbd_params": bg_fit.to_df(spark),
        "gamma_gamma_params": gg_fit.to_df(spark),
        "validation_metrics": metrics,
        "dataset_profile": prepared.dataset_profile,
        "split_profile": prepared.split_profile,
        "customer_base_profile": prepared.customer_base,
    }
    for name, table in build_report_tables(preds, holdout, metrics).items():
        tables[f"reports/{name}"] = table
    paths |= sinks.write_tables(tables, out)
    readback = sinks.read_csv(spark, paths["predictions"], preds.schema).select(*segments.PREDICTION_COLUMNS)
    return RunOutputs(predictions=readback, paths=paths, notes=notes)


def discounted_clv_with_fallback(
    customers: DataFrame, bg: BGNBDParams, gg: GammaGammaParams, settings: ValuationSettings = DEFAULTS
) -> DataFrame:
    """Model value where one-time buyers get the repeat buyers' mean order value when q <= 1."""
    m = scoring.expected_order_value_col(gg.cols())
    if gg.q <= 1.0:
        repeat_mean = customers.where(F.col("frequency") > 0).agg(F.avg(m).alias("fallback_value"))
        base = customers.crossJoin(F.broadcast(repeat_mean))
        use = F.col("frequency") == 0
        order_value = F.when(use, F.col("fallback_value")).otherwise(m)
    else:
        base = customers.withColumn("fallback_value", F.lit(None).cast("double"))
        use = F.lit(False)
        order_value = m
    scored = scoring.with_model_scores(base, bg.cols(), gg.cols(), settings, order_value=order_value)
    return scored.select(
        "customer_id",
        "frequency",
        "predicted_avg_value",
        "bgnbd_clv",
        use.alias("fallback_used"),
    )
