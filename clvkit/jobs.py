"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes a SparkSession and the folder holding ``invoice_lines``,
``invoice_feed``, ``model_params`` and ``segment_actions`` (one
``<name>.parquet`` each) and returns a DataFrame.  Jobs that write output put
it under ``<output folder>/<job>`` (see ``clvkit.session.output_root``),
replacing any earlier output there.  Model jobs that do not fit use the
stored ``baseline`` parameter set.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvkit.operators import (
    baskets,
    buyers,
    cancellations,
    cleaning,
    cohorts,
    demand,
    fitting,
    prices,
    profiles,
    reports,
    scoring,
    segments,
    simple,
    spend_limits,
    split,
    summary,
    tiers,
    uncertainty,
    value_history,
    waits,
)
from clvkit.operators.params import (
    BGNBD_NAMES,
    GAMMA_GAMMA_NAMES,
    column_params,
    param_sets,
    stored_params,
)
from clvkit.operators.quantiles import exact_median, exact_quantiles_of
from clvkit.plans import pipeline
from clvkit.session import cut_lineage, output_root, spread
from clvkit.settings import DEFAULTS
from clvkit.sources import sinks
from clvkit.sources.feed import FEED_COLUMNS, latest_feed_lines, merge_feed_lines, parse_feed_lines, quarantined_lines, typed_lines
from clvkit.sources.transactions import read_table, scan_invoice_lines
from clvkit.sources.versions import VersionedTable

BASELINE = "baseline"


def output_path(spark: SparkSession, job: str) -> str:
    """Output folder of ``job``, the same in every application."""
    return f"{output_root(spark)}/{job}"


# ---------------------------------------------------------------- inputs


def _lines(spark, folder):
    return scan_invoice_lines(spark, folder)


def _clean(spark, folder):
    return cleaning.clean_transactions(_lines(spark, folder))


def _summary(spark, folder) -> DataFrame:
    return cut_lineage(spread(summary.customer_summary(_clean(spark, folder))))


def _validation(spark, folder) -> DataFrame:
    return cut_lineage(spread(summary.validation_summary(_clean(spark, folder))))


def _baseline(spark, folder):
    return stored_params(read_table(spark, folder, "model_params"), BASELINE)


def _actions(spark, folder):
    return read_table(spark, folder, "segment_actions")


# ---------------------------------------------------------------- preparation


def scan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed invoice lines with the engine's column names."""
    return _lines(spark, folder)


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines kept by the cleaning rules, with line revenue."""
    return _clean(spark, folder)


def price_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchased line beside the price at which its product last sold before."""
    return prices.price_in_force(_lines(spark, folder))


def demand_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Dates at which a product's weekly sales move to a new lasting level."""
    return demand.demand_shifts(_lines(spark, folder))


def buyers_in_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyers of every run of months, from daily sketches that are written first."""
    daily = sinks.write_and_read_parquet(
        buyers.daily_buyers(_clean(spark, folder)), f"{output_path(spark, 'buyers_in_any_period')}/daily_buyers"
    )
    return buyers.buyers_by_months(daily)


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines removed per cleaning rule."""
    return cleaning.cleaning_report(_lines(spark, folder))


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Clean timed lines with their period and the split time."""
    return split.time_split(_clean(spark, folder))


def split_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Bounds and line counts of the train and holdout periods."""
    return split.split_profile(_clean(spark, folder))


def order_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Train orders with their value."""
    return summary.order_rollup(_clean(spark, folder))


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency, tenure and monetary value per customer."""
    return summary.customer_summary(_clean(spark, folder))


def holdout_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct holdout invoices per summary customer."""
    return summary.holdout_purchases(_clean(spark, folder))


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Customer summary with actual holdout purchases."""
    return summary.validation_summary(_clean(spark, folder))


def repeat_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with a repeat order."""
    return summary.repeat_buyers(summary.customer_summary(_clean(spark, folder)))


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts, customers, date range and revenue of the input."""
    return profiles.dataset_profile(_lines(spark, folder))


def approx_dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """As dataset_profile with a sketch-based customer count."""
    return profiles.approx_dataset_profile(_lines(spark, folder))


def customer_base_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One-time versus repeat buyers and mean features."""
    return profiles.customer_base_profile(summary.customer_summary(_clean(spark, folder)))


def prepare_customer_data(spark: SparkSession, folder: str) -> DataFrame:
    """The validation summary, written as CSV with the three profiles."""
    out = output_path(spark, "prepare_customer_data")
    prepared = pipeline.prepare_customer_data(_lines(spark, folder), f"{out}/customer_summary")
    profiles_by_name = {
        "dataset_profile": prepared.dataset_profile,
        "split_profile": prepared.split_profile,
        "customer_base_profile": prepared.customer_base,
    }
    sinks.write_tables(profiles_by_name, out)
    return prepared.validation


def write_customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the validation summary as CSV and read it back."""
    validation = _validation(spark, folder)
    return sinks.write_and_read_csv(validation, output_path(spark, "write_customer_summary"))


# ---------------------------------------------------------------- simple value


def simple_clv(spark: SparkSession, folder: str) -> DataFrame:
    """Historical-rate value per customer."""
    return simple.simple_clv(summary.customer_summary(_clean(spark, folder))).select(
        "customer_id", "n_orders", "tenure", "monetary", "age_years", "orders_per_year", "simple_clv", "simple_clv_npv"
    )


def _simple_scored(spark, folder) -> DataFrame:
    return cut_lineage(simple.simple_clv(summary.customer_summary(_clean(spark, folder))))


def simple_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartile tiers of the discounted simple value."""
    return tiers.quartile_tiers(_simple_scored(spark, folder), "simple_clv_npv").select(
        "customer_id", "simple_clv_npv", "clv_segment", "tier_rank"
    )


def approx_simple_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Quartile tiers of the simple value from approximate edges."""
    scored = simple.simple_clv(summary.customer_summary(_clean(spark, folder)))
    return tiers.approx_quartile_tiers(scored, "simple_clv_npv").select(
        "customer_id", "simple_clv_npv", "clv_segment", "tier_rank", "q1", "q2", "q3"
    )


def simple_tier_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Tier table of the simple value."""
    tiered = tiers.quartile_tiers(_simple_scored(spark, folder), "simple_clv_npv")
    return simple.simple_tier_summary(tiered)


def value_simple(spark: SparkSession, folder: str) -> DataFrame:
    """Simple value with tiers; the tier table is written beside it."""
    scored, tier_table = pipeline.value_simple(summary.customer_summary(_clean(spark, folder)))
    sinks.write_parquet(tier_table, output_path(spark, "value_simple") + "/tier_summary")
    return scored


# ---------------------------------------------------------------- models at stored parameters


def _scored_baseline(spark, folder) -> DataFrame:
    bg, gg = _baseline(spark, folder)
    return cut_lineage(scoring.with_model_scores(_summary(spark, folder), bg.cols(), gg.cols()))


def prob_alive(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of being active at the split, per customer."""
    bg, _ = _baseline(spark, folder)
    return summary.customer_summary(_clean(spark, folder)).select(
        "customer_id", scoring.prob_alive_col(bg.cols()).alias("prob_alive")
    )


def expected_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Expected purchases in the next 90 days, per customer."""
    bg, _ = _baseline(spark, folder)
    return summary.customer_summary(_clean(spark, folder)).select(
        "customer_id", scoring.expected_purchases_col(bg.cols(), DEFAULTS.forecast_days).alias("predicted_purchases")
    )


def expected_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Expected order value, per customer."""
    _, gg = _baseline(spark, folder)
    return summary.customer_summary(_clean(spark, folder)).select(
        "customer_id", scoring.expected_order_value_col(gg.cols()).alias("predicted_avg_value")
    )


def discounted_clv(spark: SparkSession, folder: str) -> DataFrame:
    """36-month discounted model value, per customer."""
    bg, gg = _baseline(spark, folder)
    scored = scoring.with_model_scores(summary.customer_summary(_clean(spark, folder)), bg.cols(), gg.cols())
    return scored.select("customer_id", "bgnbd_clv")


def track_portfolio_value(spark: SparkSession, folder: str) -> DataFrame:
    """Model value of the customer base month by month; each customer's values are written."""
    bg, gg = _baseline(spark, folder)
    clean = _clean(spark, folder)
    scored = scoring.with_model_scores(spread(value_history.monthly_summaries(clean)), bg.cols(), gg.cols())
    values = sinks.write_and_read_parquet(
        scored.select("as_of", "customer_id", "bgnbd_clv"), f"{output_path(spark, 'track_portfolio_value')}/customer_values"
    )
    return value_history.portfolio_changes(values, value_history.valuation_dates(clean))


def value_net_of_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Model value as bought, and on the goods that customers kept."""
    orders = cut_lineage(cancellations.net_orders(_lines(spark, folder)))
    return pipeline.value_net_of_cancellations(orders, *_baseline(spark, folder))


def discounted_clv_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Model value with the one-time-buyer fallback under the 'q_below_one' set."""
    bg, gg = stored_params(read_table(spark, folder, "model_params"), "q_below_one")
    return pipeline.discounted_clv_with_fallback(_summary(spark, folder), bg, gg)


def purchase_forecast_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative and monthly expected purchases over 36 months."""
    bg, _ = _baseline(spark, folder)
    return scoring.purchase_forecast_curve(summary.customer_summary(_clean(spark, folder)), bg.cols())


def holdout_scores(spark: SparkSession, folder: str) -> DataFrame:
    """90-day forecast beside the actual holdout purchases."""
    bg, _ = _baseline(spark, folder)
    return scoring.holdout_scores(summary.validation_summary(_clean(spark, folder)), bg.cols(), DEFAULTS.forecast_days)


def validation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast error and correlation on the holdout."""
    return scoring.validation_metrics(holdout_scores(spark, folder))


def model_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartile tiers of the model value."""
    return tiers.quartile_tiers(_scored_baseline(spark, folder), "bgnbd_clv").select(
        "customer_id", "bgnbd_clv", "clv_segment", "tier_rank"
    )


def approx_model_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Quartile tiers of the model value from approximate edges."""
    return tiers.approx_quartile_tiers(_scored_baseline(spark, folder), "bgnbd_clv").select(
        "customer_id", "bgnbd_clv", "clv_segment", "tier_rank", "q1", "q2", "q3"
    )


def forecast_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean forecast, mean alive probability and likely-active customers."""
    bg, _ = _baseline(spark, folder)
    scored = summary.customer_summary(_clean(spark, folder)).select(
        scoring.prob_alive_col(bg.cols()).alias("prob_alive"),
        scoring.expected_purchases_col(bg.cols(), DEFAULTS.forecast_days).alias("predicted_purchases"),
    )
    n = F.count(F.lit(1))
    alive = F.count_if(F.col("prob_alive") > DEFAULTS.alive_threshold)
    return scored.agg(
        n.cast("bigint").alias("customers"),
        F.avg("predicted_purchases").alias("avg_predicted_purchases"),
        F.avg("prob_alive").alias("avg_prob_alive"),
        alive.cast("bigint").alias("likely_alive"),
        F.try_divide(alive, n).cast("double").alias("likely_alive_share"),
    )


def clv_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, total and exact median model value."""
    scored = _scored_baseline(spark, folder)
    median = exact_median(scored, "bgnbd_clv")
    return scored.agg(F.avg("bgnbd_clv").alias("avg_clv"), F.sum("bgnbd_clv").alias("total_clv")).withColumn(
        "median_clv", F.lit(median).cast("double")
    )


def model_tier_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Tier table of the model value."""
    return pipeline.model_tier_summary(tiers.quartile_tiers(_scored_baseline(spark, folder), "bgnbd_clv"))


# ---------------------------------------------------------------- every stored parameter set


def _with_param_sets(spark, folder, customers: DataFrame) -> DataFrame:
    return customers.crossJoin(param_sets(read_table(spark, folder, "model_params")))


def score_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer scored and tiered under every stored parameter set.

    Tiers are per parameter set: exact quartiles of each set's values.
    """
    params = read_table(spark, folder, "model_params")
    crossed = _with_param_sets(spark, folder, _summary(spark, folder))
    cols = column_params()
    scored = cut_lineage(
        scoring.with_model_scores(crossed, {k: cols[k] for k in BGNBD_NAMES}, {k: cols[k] for k in GAMMA_GAMMA_NAMES})
        .select("param_set", "customer_id", "prob_alive", "predicted_purchases", "predicted_avg_value", "bgnbd_clv")
    )
    names = [r["param_set"] for r in params.select("param_set").distinct().collect()]
    values = {f"set{i}": F.when(F.col("param_set") == name, F.col("bgnbd_clv")) for i, name in enumerate(names)}
    edges = exact_quantiles_of(scored, {key: (value, tiers.QUARTILES) for key, value in values.items()})
    rows = [(name, *found) for name, found in zip(names, edges.values())]
    edge_df = F.broadcast(spark.createDataFrame(rows, "param_set STRING, q1 DOUBLE, q2 DOUBLE, q3 DOUBLE"))
    out = scored.join(edge_df, "param_set", "inner")
    rank = tiers.tier_rank(F.col("bgnbd_clv"), F.col("q1"), F.col("q2"), F.col("q3"))
    return out.select(
        "param_set",
        "customer_id",
        "prob_alive",
        "predicted_purchases",
        "predicted_avg_value",
        "bgnbd_clv",
        tiers.tier_label(rank).alias("clv_segment"),
        rank.alias("tier_rank"),
    )


def bgnbd_log_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """BG/NBD log-likelihood of the train summary under each stored set."""
    from clvkit.functions import bgnbd

    crossed = _with_param_sets(spark, folder, summary.customer_summary(_clean(spark, folder)))
    x, tx, t = (F.col(c).cast("double") for c in ("frequency", "recency", "tenure"))
    ll = bgnbd.log_likelihood(x, tx, t, F.col("r"), F.col("alpha"), F.col("a"), F.col("b"))
    return crossed.groupBy("param_set").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.avg(ll).alias("mean_loglik"),
        F.sum(ll).alias("total_loglik"),
    )


def gamma_gamma_log_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Gamma-Gamma log-likelihood of the repeat buyers under each stored set."""
    from clvkit.functions import gamma_gamma

    repeat = summary.repeat_buyers(summary.customer_summary(_clean(spark, folder)))
    crossed = _with_param_sets(spark, folder, repeat)
    ll = gamma_gamma.log_likelihood(F.col("frequency").cast("double"), F.col("monetary"), F.col("p"), F.col("q"), F.col("v"))
    return crossed.groupBy("param_set").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.avg(ll).alias("mean_loglik"),
        F.sum(ll).alias("total_loglik"),
    )


def _backtest(spark, folder, horizon) -> DataFrame:
    validation = _validation(spark, folder)
    forecast = scoring.expected_purchases_col(column_params(BGNBD_NAMES), horizon)
    crossed = _with_param_sets(spark, folder, validation).withColumn("forecast", forecast)
    return crossed.groupBy("param_set").agg(
        *scoring.forecast_metrics_aggs(F.col("actual_future_purchases"), F.col("forecast"))
    )


def holdout_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """90-day forecast error and correlation per stored set."""
    return _backtest(spark, folder, DEFAULTS.forecast_days)


def _holdout_length(spark, folder) -> int:
    clean = _clean(spark, folder).where(F.col("invoice_ts").isNotNull())
    return int(split.holdout_days(split.split_bounds(clean)).first()["horizon_days"])


def holdout_backtest_full_window(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast over the whole holdout length per stored set."""
    days = _holdout_length(spark, folder)
    out = _backtest(spark, folder, days)
    return out.select("param_set", F.lit(days).cast("int").alias("horizon_days"), *[c for c in out.columns if c != "param_set"])


# ---------------------------------------------------------------- fitted models


def fit_bgnbd(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted r, alpha, a, b with objective and convergence."""
    return fitting.fit_bgnbd(_summary(spark, folder)).to_df(spark)


def fit_gamma_gamma(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted p, q, v with objective and convergence."""
    return fitting.fit_gamma_gamma(summary.repeat_buyers(_summary(spark, folder))).to_df(spark)


def value_probabilistic(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted model scores and tiers; fits, tier table and metrics written beside."""
    result = pipeline.value_probabilistic(_validation(spark, folder))
    out = output_path(spark, "value_probabilistic")
    tables = {
        "bgnbd_params": result.bgnbd_fit.to_df(spark),
        "gamma_gamma_params": result.gamma_gamma_fit.to_df(spark),
        "tier_summary": result.tier_summary,
        "validation_metrics": result.metrics,
    }
    sinks.write_tables(tables, out)
    return result.scores


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted forecast over the holdout length against actual and naive forecasts."""
    validation = _validation(spark, folder)
    fit = fitting.fit_bgnbd(validation)
    days = _holdout_length(spark, folder)
    return validation.select(
        "customer_id",
        "n_orders",
        "tenure",
        "actual_future_purchases",
        scoring.expected_purchases_col(fit.params.cols(), days).alias("predicted_purchases"),
        (F.col("n_orders") / F.col("tenure") * F.lit(float(days))).alias("naive_purchases"),
    )


def value_uncertainty(spark: SparkSession, folder: str) -> DataFrame:
    """95% intervals of the fitted parameters and the portfolio value; all refits are written."""
    found = uncertainty.value_uncertainty(_summary(spark, folder))
    sinks.write_parquet(found.resamples, output_path(spark, "value_uncertainty") + "/resamples")
    return found.intervals


# ---------------------------------------------------------------- segments


def _segmented(spark, folder) -> pipeline.Segmented:
    bg, gg = _baseline(spark, folder)
    return pipeline.segment_customers(_validation(spark, folder), bg, gg, _actions(spark, folder))


def combine_models(spark: SparkSession, folder: str) -> DataFrame:
    """Both valuations side by side per customer."""
    bg, gg = _baseline(spark, folder)
    both = pipeline.score_both(_summary(spark, folder), bg, gg)
    return both.select(*segments.PREDICTION_COLUMNS[:-1])


def strategic_segments(spark: SparkSession, folder: str) -> DataFrame:
    """2x2 segment of each customer by the two medians."""
    return _segmented(spark, folder).predictions.select("customer_id", "simple_clv_npv", "bgnbd_clv", "strategic_segment")


def segment_playbook(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's recommended action and budget priority."""
    return segments.segment_playbook(_segmented(spark, folder).predictions, _actions(spark, folder))


def segment_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The 14-column predictions; predictions and segment tables written."""
    seg = _segmented(spark, folder)
    out = output_path(spark, "segment_customers")
    sinks.write_csv(seg.predictions, f"{out}/predictions")
    tables = {
        "portfolio_comparison": seg.portfolio,
        "segment_summary": seg.segment_summary,
        "segment_counts": seg.segment_counts,
    }
    sinks.write_tables(tables, out)
    return seg.predictions


def retention_spend_limit(spark: SparkSession, folder: str) -> DataFrame:
    """What keeping or winning back each customer may cost at most, with the action to take."""
    bg, gg = _baseline(spark, folder)
    scored = _scored_baseline(spark, folder)
    found = segments.with_strategic_segments(pipeline.score_both(scored.select(*summary.SUMMARY_COLUMNS), bg, gg))
    return spend_limits.retention_spend_limit(scored, found, _actions(spark, folder), bg)


def time_to_next_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """How long customers of each segment take to order again, open waits included."""
    train = split.time_split(_clean(spark, folder)).where("period = 'train' and invoice_no is not null")
    return waits.time_to_next_purchase(train, _segmented(spark, folder).predictions)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Products that customers of each segment buy together, as rules for offers."""
    return baskets.products_bought_together(split.train_lines(_clean(spark, folder)), _segmented(spark, folder).predictions)


def portfolio_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return _segmented(spark, folder).portfolio


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _segmented(spark, folder).segment_summary


def segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _segmented(spark, folder).segment_counts


def segment_value_share(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_value_share(_segmented(spark, folder).predictions)


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _segmented(spark, folder).executive_summary


def write_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the predictions as CSV and read them back."""
    return sinks.write_and_read_csv(_segmented(spark, folder).predictions, output_path(spark, "write_predictions"))


def write_executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the executive summary table and read it back in segment order."""
    path = output_path(spark, "write_executive_summary")
    return sinks.write_and_read_parquet(_segmented(spark, folder).executive_summary, path).orderBy("segment_order")


# ---------------------------------------------------------------- cohorts


def cohort_value_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Mean model value by month of first purchase, to compare acquisition cohorts."""
    return cohorts.cohort_value_curve(_scored_baseline(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each cohort keep buying, and what they have spent so far."""
    return cohorts.cohort_retention(_clean(spark, folder))


def segment_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between segments from the split date to the end of the data."""
    bg, gg = _baseline(spark, folder)

    def segmented(customers: DataFrame) -> DataFrame:
        return segments.with_strategic_segments(pipeline.score_both(customers, bg, gg))

    at_end = cut_lineage(spread(summary.summary_at_end(_clean(spark, folder))))
    return cohorts.segment_transitions(segmented(_summary(spark, folder)), segmented(at_end))


# ---------------------------------------------------------------- reports


def _report_inputs(spark, folder):
    bg, gg = _baseline(spark, folder)
    validation = _validation(spark, folder)
    seg = pipeline.segment_customers(validation, bg, gg, _actions(spark, folder))
    holdout = cut_lineage(scoring.holdout_scores(validation, bg.cols(), DEFAULTS.forecast_days))
    return seg, holdout


def clv_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.clv_histogram(_segmented(spark, folder).predictions, 50)


def alive_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.alive_histogram(_segmented(spark, folder).predictions, 40)


def alive_histogram_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.alive_histogram_by_segment(_segmented(spark, folder).predictions, 30)


def purchase_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.purchase_histogram(cut_lineage(holdout_scores(spark, folder)))


def validation_points(spark: SparkSession, folder: str) -> DataFrame:
    return reports.validation_points(holdout_scores(spark, folder))


def model_comparison_points(spark: SparkSession, folder: str) -> DataFrame:
    return reports.model_comparison_points(_segmented(spark, folder).predictions)


def segment_matrix_points(spark: SparkSession, folder: str) -> DataFrame:
    seg = _segmented(spark, folder)
    return reports.segment_matrix_points(seg.predictions, seg.medians)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers(_segmented(spark, folder).predictions, 20)


def top_customers_short(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers(_segmented(spark, folder).predictions, 10, short=True)


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    seg, holdout = _report_inputs(spark, folder)
    return reports.dashboard_kpis(seg.predictions, scoring.validation_metrics(holdout))


def build_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write every chart and dashboard table; returns (table, rows, path)."""
    seg, holdout = _report_inputs(spark, folder)
    metrics = scoring.validation_metrics(holdout)
    out = output_path(spark, "build_report_tables")
    rows = list(sinks.write_tables(pipeline.build_report_tables(seg.predictions, holdout, metrics), out).items())
    listing = spark.createDataFrame(rows, "table STRING, path STRING")
    counts = [
        spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table"), "rows")
        for n, p in rows
    ]
    union = counts[0]
    for c in counts[1:]:
        union = union.unionByName(c)
    return listing.join(union, "table").select("table", F.col("rows").cast("bigint"), "path")


def run_clv_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """The whole run with fitted models; returns the written predictions."""
    result = pipeline.run_clv_analysis(_lines(spark, folder), _actions(spark, folder), output_path(spark, "run_clv_analysis"))
    return result.predictions


# ---------------------------------------------------------------- landing feed


def _feed(spark, folder) -> DataFrame:
    return read_table(spark, folder, "invoice_feed").select(*FEED_COLUMNS)


def upsert_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Current row of every file line, merged into the lines loaded before.

    Every input table has its own table of current lines.
    """
    name = hashlib.sha256(folder.encode()).hexdigest()[:16]
    return upsert_lines(_feed(spark, folder), f"{output_path(spark, 'upsert_feed_lines')}/{name}")


def upsert_lines(incoming: DataFrame, table_path: str) -> DataFrame:
    """Merge landing rows into the versioned table at ``table_path`` and return it."""
    table = VersionedTable(incoming.sparkSession, table_path)
    current = table.read()
    merged = latest_feed_lines(incoming) if current is None else merge_feed_lines(current, incoming)
    return table.replace(merged)


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Latest file lines that fail parsing, with the first failing check."""
    bad = quarantined_lines(parse_feed_lines(latest_feed_lines(_feed(spark, folder))))
    return sinks.write_and_read_parquet(bad, output_path(spark, "feed_quarantine"))


def ingest_invoice_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed lines of the latest loads, written with their quarantine."""
    out = output_path(spark, "ingest_invoice_feed")
    parsed = cut_lineage(parse_feed_lines(latest_feed_lines(_feed(spark, folder))))
    sinks.write_parquet(quarantined_lines(parsed), f"{out}/quarantine")
    return sinks.write_and_read_parquet(typed_lines(parsed), f"{out}/typed_lines")


def refresh_customer_values(spark: SparkSession, folder: str) -> DataFrame:
    """Customer values as of the latest invoice, with newly landed files taken in.

    Landed invoices that the history already has are left out.  Both models are
    fitted anew; fits, quarantined lines and predictions are written.
    """
    out = output_path(spark, "refresh_customer_values")
    parsed = cut_lineage(parse_feed_lines(latest_feed_lines(_feed(spark, folder))))
    sinks.write_parquet(quarantined_lines(parsed), f"{out}/quarantine")
    history = _lines(spark, folder)
    landed = typed_lines(parsed).select(history.columns).join(history.select("invoice_no"), "invoice_no", "left_anti")
    clean = cleaning.clean_transactions(history.unionByName(landed))
    customers = cut_lineage(spread(summary.summary_at_end(clean)))
    bg, gg, _ = pipeline.fit_models(customers)
    sinks.write_parquet(bg.to_df(spark), f"{out}/bgnbd_params")
    sinks.write_parquet(gg.to_df(spark), f"{out}/gamma_gamma_params")
    found = pipeline.segment_customers(customers, bg.params, gg.params, _actions(spark, folder)).predictions
    as_of = clean.agg(F.max("invoice_ts").alias("as_of_ts"))
    dated = cut_lineage(F.broadcast(as_of).crossJoin(found))
    sinks.write_csv(dated, f"{out}/predictions")
    return dated
