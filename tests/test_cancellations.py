"""Values net of cancellations, and values refreshed with landed files."""

from collections import defaultdict

from pyspark.sql import functions as F

from clvkit import jobs
from clvkit.operators.cancellations import net_orders
from clvkit.operators.cleaning import keep_line
from clvkit.operators.split import split_bounds
from clvkit.sources.transactions import scan_invoice_lines


def _net_by_hand(lines, split_ts):
    """Net value of each order that keeps units, walking through the lines one by one."""
    bought, cancelled = defaultdict(int), defaultdict(int)
    lines = [r for r in lines if r["customer_id"] and r["invoice_ts"] and r["invoice_ts"] <= split_ts and r["invoice_no"]]
    for r in lines:
        if not r["invoice_no"].startswith("C") and r["quantity"] > 0 and (r["unit_price"] or 0) > 0:
            item = r["customer_id"], r["stock_code"], r["unit_price"]
            bought[(item, r["invoice_ts"], r["invoice_no"])] += r["quantity"]
    orders = defaultdict(list)
    for item, ts, no in bought:
        orders[item].append((ts, no))
    for r in lines:
        if r["invoice_no"].startswith("C") and r["quantity"] < 0:
            item = r["customer_id"], r["stock_code"], r["unit_price"]
            before = [o for o in orders.get(item, []) if o[0] <= r["invoice_ts"]]
            if before and None not in item:
                cancelled[(item, *max(before))] -= r["quantity"]
    value = defaultdict(float)
    for key, units in bought.items():
        if units > cancelled[key]:
            value[(key[0][0], key[2], key[1])] += (units - cancelled[key]) * key[0][2]
    return value


def test_net_orders_equal_a_walk_through_the_lines(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        lines = scan_invoice_lines(spark, folder)
        split_ts = split_bounds(lines.where(keep_line())).first()["split_ts"]
        expected = _net_by_hand(lines.collect(), split_ts)
        found = net_orders(lines).where("net_units > 0").collect()
        values = {(r["customer_id"], r["invoice_no"], r["invoice_ts"]): r["net_value"] for r in found}
        assert len(found) == len(values) and values.keys() == expected.keys()
        assert all(abs(values[k] - v) <= 1e-9 * v for k, v in expected.items())


def test_gross_columns_equal_the_plain_value(spark, sf0001):
    found = jobs.value_net_of_cancellations(spark, sf0001).toPandas().set_index("customer_id").sort_index()
    plain = jobs.discounted_clv(spark, sf0001).toPandas().set_index("customer_id").sort_index()
    assert found.index.equals(plain.index)
    assert ((found["bgnbd_clv"] - plain["bgnbd_clv"]).abs() <= 1e-9 * plain["bgnbd_clv"].abs()).all()
    assert not (found["net_orders"] > found["n_orders"]).any()
    assert (found["net_monetary"] != found["monetary"]).any()


def test_refreshed_values_take_in_landed_files_once(spark, sf0001, scratch_dir):
    first = jobs.refresh_customer_values(spark, sf0001)
    for name in ("invoice_lines", "invoice_feed", "segment_actions"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "invoice_feed":  # all files land a second time
            table = table.union(table.withColumn("loaded_at", F.expr("loaded_at + INTERVAL 1 DAY")))
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    again = jobs.refresh_customer_values(spark, scratch_dir)
    one, two = (d.toPandas().set_index("customer_id").sort_index() for d in (first, again))
    assert one.index.is_unique and one.index.equals(two.index) and one["as_of_ts"].nunique() == 1
    assert ((one["bgnbd_clv"] - two["bgnbd_clv"]).abs() <= 1e-3 * one["bgnbd_clv"].abs()).all()
    assert len(one) > jobs.customer_summary(spark, sf0001).count()
