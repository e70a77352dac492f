"""Customer-lifetime-value analytics on Spark.

The package turns raw retail invoice lines into per-customer valuations:
cleaning and time splitting (``operators.cleaning``, ``operators.split``),
recency/frequency/monetary summaries (``operators.summary``), a discounted
historical-rate valuation (``operators.simple``), BG/NBD and Gamma-Gamma models
fitted with distributed aggregations (``operators.fitting``, ``operators.scoring``),
holdout validation, strategic segments and report tables.  Every operator is a
lazy ``DataFrame -> DataFrame`` function; only model fits, exact quantiles and
sinks run Spark jobs.
"""

from clvkit.settings import ValuationSettings

__all__ = ["ValuationSettings"]
