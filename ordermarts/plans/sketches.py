"""Approximate answers at bounded error, for questions over very large tables.

* distinct customers per part: exact, counted once per part and customer before
  the customers of a part are counted;
* order value quantiles per segment: Greenwald-Khanna summaries
  (``percentile_approx``), which return actual values of the group;
* top parts by revenue: per-part sums are combined map-side before the
  shuffle, so only one partial sum per part and task crosses the network,
  and the top 20 are taken with a bounded heap (exact, hence within any
  error bound, and unaffected by a few very popular parts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermarts.plans import enrich, rollups
from ordermarts.sources.staging import Staging

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000


def approx_unique_customers_per_part(stg: Staging) -> DataFrame:
    """Per part in the lines: distinct ordering customers and line count.

    Both are exact: a part has far fewer lines than a sketch of its customers has bytes.
    """
    orders = stg.orders.select("order_key", "customer_key")
    li = stg.lineitem.select("order_key", "part_key").join(orders, "order_key", "left")
    return li.groupBy("part_key", "customer_key").agg(F.count(F.lit(1)).alias("lines")).groupBy("part_key").agg(
        F.count("customer_key").alias("approx_customers"), F.sum("lines").alias("line_count"))


def approx_order_value_quantiles(stg: Staging, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Quartiles and upper percentiles of order net value per customer segment."""
    orders = rollups.order_net_values(stg).filter(F.col("line_item_count") > 0)
    seg = enrich.int_customer_geo(stg).select(F.col("customer_key").alias("_c"),
                                              F.col("segment_code").alias("market_segment"))
    o = orders.join(seg, orders["customer_key"] == seg["_c"], "left")
    pct = F.percentile_approx(F.col("_net").cast("double"), list(QUANTILES), accuracy)
    g = o.groupBy("market_segment").agg(F.count(F.lit(1)).alias("order_count"), pct.alias("_p"))
    return g.select("market_segment", "order_count",
                    *[F.col("_p")[i].alias(name) for i, name in
                      enumerate(("p25", "p50", "p75", "p90", "p99"))])


def approx_top_parts_by_revenue(stg: Staging, n: int = 20) -> DataFrame:
    """The ``n`` parts with the highest net revenue over all order lines."""
    per_part = stg.lineitem.groupBy("part_key").agg(
        F.sum(F.col("extended_price") * (F.lit(1) - F.col("discount"))).cast("double")
        .alias("approx_net_revenue"))
    order = [F.col("approx_net_revenue").desc_nulls_last(), F.col("part_key").asc_nulls_last()]
    top = per_part.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "part_key", "approx_net_revenue")
