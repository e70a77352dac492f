"""What keeping a customer, or winning them back, may cost at most."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvkit.operators import scoring
from clvkit.operators.params import BGNBDParams
from clvkit.settings import DEFAULTS, ValuationSettings


def retention_spend_limit(
    scored: DataFrame, segmented: DataFrame, actions: DataFrame, bg: BGNBDParams, settings: ValuationSettings = DEFAULTS
) -> DataFrame:
    """Spending limits per customer, with the action their segment calls for.

    ``keep_limit`` is the model value of a customer who has surely not left: it is lost if
    they leave now.  ``win_back_limit`` is what making sure of them would add to their
    present value; nothing for one-time buyers, whom the model takes to be active.
    """
    # The forecast of a customer seen on the last day differs only in the chance of being
    # active, which is never too small to divide by.
    seen_last_day = scored.withColumn("recency", F.col("tenure")).select(
        "customer_id",
        (
            F.lit(settings.margin)
            * F.col("predicted_avg_value")
            * scoring.discounted_purchases_col(bg.cols(), settings)
            / scoring.prob_alive_col(bg.cols())
        ).alias("keep_limit"),
    )
    one_time = F.col("frequency") == 0
    keep = F.when(one_time, F.col("bgnbd_clv")).otherwise(F.col("keep_limit"))
    gain = F.when(one_time, F.lit(0.0)).otherwise(F.greatest(F.col("keep_limit") - F.col("bgnbd_clv"), F.lit(0.0)))
    playbook = actions.select("strategic_segment", "action", "budget_priority")
    return (
        scored.join(seen_last_day, "customer_id")
        .join(segmented.select("customer_id", "strategic_segment"), "customer_id", "left")
        .join(playbook, "strategic_segment", "left")
        .select(
            "customer_id",
            "strategic_segment",
            "prob_alive",
            "bgnbd_clv",
            keep.alias("keep_limit"),
            gain.alias("win_back_limit"),
            "action",
            "budget_priority",
        )
    )
