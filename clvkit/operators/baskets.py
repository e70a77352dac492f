"""Products that customers of a segment buy together, as rules for offers."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvkit.session import checkpoint_dir, cut_lineage

#: A set is frequent in a segment if this share of its baskets, and this many, hold all of it.
BASKETS_PER_FREQUENT_SET = 100
LEAST_BASKETS = 10

RULE_COLUMNS = "strategic_segment STRING, antecedent ARRAY<STRING>, consequent STRING, baskets BIGINT, support DOUBLE, confidence DOUBLE, lift DOUBLE"


def segment_baskets(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """The distinct products of each invoice of a customer, with the customer's segment.

    Lines without an invoice number and customers without a segment are left out.
    Repeated lines are combined before the shuffle, so a basket never holds more rows
    than products.
    """
    products = lines.where(F.col("invoice_no").isNotNull()).select("customer_id", "invoice_no", "stock_code").distinct()
    return (
        products.groupBy("customer_id", "invoice_no")
        .agg(F.collect_list("stock_code").alias("products"))
        .join(segments.select("customer_id", "strategic_segment"), "customer_id")
        .select("strategic_segment", "products")
    )


def _written(table: DataFrame) -> DataFrame:
    """Write ``table`` to the shared folder, so that Spark knows its size when it joins it."""
    path = f"{checkpoint_dir(table.sparkSession).rstrip('/')}/frequent-sets-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def frequent_sets(baskets: DataFrame, needed: int) -> list[DataFrame]:
    """All sets of products that ``needed`` or more baskets hold whole, one table for each size.

    The tables have the ascending ``products`` of each set and its number of ``baskets``.
    Sets grow by one product at a time, and only frequent ones grow further.  The baskets
    are counted where they lie: only counts are shuffled, never baskets.
    """
    single = (
        baskets.select(F.explode("products").alias("product"))
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .where(F.col("baskets") >= needed)
    )
    found = [_written(single.select(F.array("product").alias("products"), "baskets"))]
    frequent = found[0].agg(F.flatten(F.collect_list("products")).alias("frequent"))
    # Equal baskets are counted together once the rare products have left them.
    kept = (
        baskets.crossJoin(F.broadcast(frequent))
        .select(F.array_sort(F.array_intersect("products", "frequent")).alias("products"))
        .where(F.size("products") > 1)
        .groupBy("products")
        .agg(F.count(F.lit(1)).alias("times"))
    )
    # Each row is a frequent set within a basket, with the later products that may join it.
    grown = _written(kept).select("times", F.array().cast("array<string>").alias("held"), F.col("products").alias("later"))
    grown = _with_next_product(grown)
    while True:
        counts = (
            grown.select("held", F.explode("later").alias("product"), "times")
            .groupBy("held", "product")
            .agg(F.sum("times").alias("baskets"))
            .where(F.col("baskets") >= needed)
        )
        larger = _written(counts)
        if larger.isEmpty():
            return found
        found.append(larger.select(F.concat("held", F.array("product")).alias("products"), "baskets"))
        joining = larger.groupBy("held").agg(F.collect_list("product").alias("joining"))
        possible = grown.join(joining, "held").withColumn("later", F.array_intersect("later", "joining"))
        grown = _written(_with_next_product(possible))


def _with_next_product(grown: DataFrame) -> DataFrame:
    """Each held set with each later product added; the products after that one stay later."""
    return (
        grown.select("times", "held", "later", F.posexplode("later").alias("place", "product"))
        .where(F.col("place") < F.size("later") - 1)
        .select(
            "times",
            F.concat("held", F.array("product")).alias("held"),
            F.slice("later", F.col("place") + 2, F.size("later")).alias("later"),
        )
    )


def offer_rules(baskets: DataFrame, n_baskets: int) -> DataFrame:
    """Rules of one segment: each frequent set once for each of its products as consequent.

    ``baskets`` has one array of distinct ``products`` per basket.
    """
    needed = max(LEAST_BASKETS, -(-n_baskets // BASKETS_PER_FREQUENT_SET))
    sets = reduce(DataFrame.unionByName, frequent_sets(baskets, needed))
    rules = sets.where(F.size("products") > 1).select("products", "baskets", F.explode("products").alias("consequent"))
    # Every part of a frequent set is frequent too, so both joins find their row.
    antecedents = sets.select(F.col("products").alias("antecedent"), F.col("baskets").alias("with_antecedent"))
    consequents = sets.where(F.size("products") == 1).select(
        F.col("products")[0].alias("consequent"), F.col("baskets").alias("with_consequent")
    )
    confidence = F.col("baskets") / F.col("with_antecedent")
    return (
        rules.withColumn("antecedent", F.array_remove("products", F.col("consequent")))
        .join(antecedents, "antecedent")
        .join(consequents, "consequent")
        .select(
            "antecedent",
            "consequent",
            "baskets",
            (F.col("baskets") / n_baskets).alias("support"),
            confidence.alias("confidence"),
            (confidence / (F.col("with_consequent") / n_baskets)).alias("lift"),
        )
    )


def products_bought_together(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Rules of every segment with support, confidence and lift within the segment.

    A segment with fewer than ten baskets has no rules.
    """
    baskets = cut_lineage(segment_baskets(lines, segments))
    # At most four segments exist.
    counts = baskets.groupBy("strategic_segment").count().where(F.col("count") >= LEAST_BASKETS).collect()
    rules = [
        offer_rules(baskets.where(F.col("strategic_segment") == name).select("products"), n).select(
            F.lit(name).alias("strategic_segment"), "*"
        )
        for name, n in sorted(counts)
    ]
    return reduce(DataFrame.unionByName, rules, lines.sparkSession.createDataFrame([], RULE_COLUMNS))
