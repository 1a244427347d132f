"""Per-order, per-customer and per-supplier rollups of order lines.

Lines are aggregated by key *before* any header or dimension join, so the big
table is reduced by a partial (map-side) hash aggregate and only one row per
order, customer or supplier is shuffled into the joins. Money sums stay
decimal and become doubles at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermarts.functions import measures as m
from ordermarts.sources.staging import Staging


def priced(lines: DataFrame) -> DataFrame:
    """Add exact decimal line money: ``_gross``, ``_disc``, ``_net``, ``_tax``."""
    return lines.withColumns({
        "_gross": m.gross_revenue(),
        "_disc": m.discount_amount(),
        "_net": m.net_revenue(),
        "_tax": m.tax_amount(),
    })


def grouped(df: DataFrame, key: str, aggregates: list, distinct: dict[str, object],
            null_safe: bool = False, few_rows: bool = False) -> DataFrame:
    """``aggregates`` and exact distinct counts per ``key``.

    The distinct counts run as an aggregate of their own (Spark expands the
    rows once per counted column and pre-aggregates per (key, value)); mixing
    them with ordinary sums in one aggregate makes Spark fall back to a
    sort-based aggregate. Both results are hash-partitioned on ``key``, so
    joining them back costs no further shuffle of the input.

    With ``few_rows`` each key has so few rows that its distinct values fit in memory.
    They are then gathered as sets, which go to their key in one shuffle; expanded rows
    would be shuffled once by (key, value) and again by key. Rows without a key get no
    distinct counts.
    """
    plain = df.groupBy(key).agg(*aggregates)
    if not distinct:
        return plain
    if few_rows:
        df = df.where(F.col(key).isNotNull())
    counts = df.groupBy(F.col(key).alias("_dkey")).agg(
        *[(F.size(F.collect_set(c)).cast("long") if few_rows else F.countDistinct(c)).alias(name)
          for name, c in distinct.items()])
    cond = plain[key].eqNullSafe(counts["_dkey"]) if null_safe else plain[key] == counts["_dkey"]
    return plain.join(counts, cond, "left").drop("_dkey")


def order_line_aggregates(lines: DataFrame) -> DataFrame:
    """One row per order key found in ``lines`` with every line aggregate.

    Unused aggregates are pruned by the optimizer, so callers select what
    they need. Distinct counts stay exact (``count(distinct)``), which Spark
    pre-aggregates per (order, value) before the final merge.
    """
    p = priced(lines)
    return grouped(p, "order_key", [
        F.count("line_number").alias("line_item_count"),
        F.sum("quantity").alias("_qty"),
        F.sum("_gross").alias("_gross"),
        F.sum("_disc").alias("_disc"),
        F.sum("_net").alias("_net"),
        F.sum("_tax").alias("_tax"),
        m.mean_of_decimal("quantity").alias("avg_line_quantity"),
        m.mean_of_decimal("extended_price").alias("avg_line_revenue"),
        F.min("ship_date").alias("earliest_ship_date"),
        F.max("ship_date").alias("latest_ship_date"),
        F.min("commit_date").alias("earliest_commit_date"),
        F.max("commit_date").alias("latest_commit_date"),
        F.min("receipt_date").alias("earliest_receipt_date"),
        F.max("receipt_date").alias("latest_receipt_date"),
        m.count_if(F.col("return_flag") == "R").alias("returned_lines"),
        m.count_if(F.col("line_status") == "F").alias("filled_lines"),
    ], {
        "unique_products": "part_key",
        "unique_suppliers": "supplier_key",
        "shipping_methods_used": "ship_mode",
        "shipping_instructions_used": "ship_instruct",
    }, few_rows=True)


_COUNTS = ("line_item_count", "unique_products", "unique_suppliers", "shipping_methods_used",
           "shipping_instructions_used", "returned_lines", "filled_lines")


def orders_with_line_aggregates(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order header with its line aggregates; counts are 0 without lines."""
    agg = order_line_aggregates(lines)
    joined = orders.join(agg, "order_key", "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("long")) for c in _COUNTS})


VOLUME_CUSTOMER = [(300, "Large Volume Customer"), (100, "Medium Volume Customer")]
VALUE_CUSTOMER = [(100000, "High Value Customer"), (50000, "Medium Value Customer")]
COMPLEXITY = [(10, "Complex Order"), (5, "Standard Order")]


def order_rollup_measures() -> dict:
    """Ratios, ladders and flags of an order rollup (M5 names)."""
    return {
        "order_discount_rate": m.ratio("_disc", "_gross"),
        "return_rate": m.ratio("returned_lines", "line_item_count"),
        "fill_rate": m.ratio("filled_lines", "line_item_count"),
        "volume_category": m.above("_qty", VOLUME_CUSTOMER, "Small Volume Customer"),
        "value_category": m.above("_gross", VALUE_CUSTOMER, "Low Value Customer"),
        "order_complexity": m.above("line_item_count", COMPLEXITY, "Simple Order"),
        "is_large_volume_order": m.flag(F.col("_qty") > 300),
    }


def money_columns(prefix: str = "total_") -> list:
    return [
        m.dbl("_qty").alias(f"{prefix}quantity"),
        m.dbl("_gross").alias(f"{prefix}gross_revenue"),
        m.dbl("_disc").alias(f"{prefix}discount_amount"),
        m.dbl("_net").alias(f"{prefix}net_revenue"),
        m.dbl("_tax").alias(f"{prefix}tax_amount"),
    ]


def order_line_rollup(stg: Staging) -> DataFrame:
    """Per order header: line counts, money totals, means, rates and classes."""
    o = orders_with_line_aggregates(
        stg.orders.select("order_key", "customer_key", "order_date"), stg.lineitem)
    o = o.withColumns(order_rollup_measures())
    return o.select(
        "order_key", "customer_key", "order_date", "line_item_count", *money_columns(),
        "avg_line_quantity", "avg_line_revenue", "earliest_ship_date", "unique_products",
        "unique_suppliers", "returned_lines", "filled_lines", "order_discount_rate",
        "return_rate", "fill_rate", "volume_category", "value_category", "order_complexity",
        "is_large_volume_order",
        m.flag(F.col("return_rate") > 0.1).alias("has_high_returns"),
        m.flag(F.col("fill_rate") < 0.8).alias("has_low_fill_rate"),
    )


def order_net_values(stg: Staging) -> DataFrame:
    """Per order header: customer, order date, line count and exact net total (decimal)."""
    p = priced(stg.lineitem).groupBy("order_key").agg(
        F.count("line_number").alias("line_item_count"), F.sum("_net").alias("_net"))
    return (stg.orders.select("order_key", "customer_key", "order_date")
            .join(p, "order_key", "left")
            .withColumn("line_item_count", F.coalesce("line_item_count", F.lit(0).cast("long"))))


# ---------------------------------------------------------------------------
# Lead times
# ---------------------------------------------------------------------------

def line_lead_times(stg: Staging) -> DataFrame:
    """Per order line (orphans kept): five day gaps, service classes and flags."""
    o = stg.orders.select("order_key", "order_date", "order_priority")
    li = stg.lineitem.join(o, "order_key", "left")
    gaps = {
        "order_to_ship_days": m.days_between("order_date", "ship_date"),
        "order_to_commit_days": m.days_between("order_date", "commit_date"),
        "order_to_receipt_days": m.days_between("order_date", "receipt_date"),
        "commit_to_ship_days": m.days_between("commit_date", "ship_date"),
        "ship_to_receipt_days": m.days_between("ship_date", "receipt_date"),
    }
    li = li.withColumns(gaps)
    flags = m.speed_flags("order_to_ship_days", "commit_to_ship_days", "ship_to_receipt_days")
    return li.select(
        "order_key", "line_number", "part_key", "supplier_key", *gaps.keys(),
        m.fulfillment_speed("order_to_ship_days").alias("fulfillment_speed_category"),
        m.commitment_accuracy("commit_to_ship_days").alias("commitment_accuracy_category"),
        m.delivery_speed("ship_to_receipt_days").alias("delivery_speed_category"),
        *[flags[k].alias(k) for k in ("is_fast_fulfillment", "is_delayed_fulfillment",
                                      "is_on_time_commitment", "is_late_commitment",
                                      "is_fast_delivery", "is_slow_delivery")],
        m.priority_category().alias("priority_category"),
        m.shipping_method_category().alias("shipping_method_category"),
    )


ORDER_GAPS = {
    "order_to_first_ship_days": ("order_date", "earliest_ship_date"),
    "order_to_last_ship_days": ("order_date", "latest_ship_date"),
    "order_to_first_commit_days": ("order_date", "earliest_commit_date"),
    "order_to_last_commit_days": ("order_date", "latest_commit_date"),
    "order_to_first_receipt_days": ("order_date", "earliest_receipt_date"),
    "order_to_last_receipt_days": ("order_date", "latest_receipt_date"),
    "first_commit_to_ship_days": ("earliest_commit_date", "earliest_ship_date"),
    "first_ship_to_receipt_days": ("earliest_ship_date", "earliest_receipt_date"),
    "last_ship_to_receipt_days": ("latest_ship_date", "latest_receipt_date"),
}


def with_order_gaps(orders_agg: DataFrame) -> DataFrame:
    """Add the nine first/last day gaps, service classes and speed flags."""
    df = orders_agg.withColumns({k: m.days_between(a, b) for k, (a, b) in ORDER_GAPS.items()})
    flags = m.speed_flags("order_to_first_ship_days", "first_commit_to_ship_days",
                          "first_ship_to_receipt_days")
    return df.withColumns({
        "fulfillment_speed_category": m.fulfillment_speed("order_to_first_ship_days"),
        "commitment_accuracy_category": m.commitment_accuracy("first_commit_to_ship_days"),
        "delivery_speed_category": m.delivery_speed("first_ship_to_receipt_days"),
        **flags,
    })


def order_lead_times(stg: Staging) -> DataFrame:
    """Per order header: first/last lead times, ship modes used, classes and flags."""
    o = orders_with_line_aggregates(stg.orders.select("order_key", "order_date"), stg.lineitem)
    o = with_order_gaps(o)
    return o.select(
        "order_key", "shipping_methods_used", "shipping_instructions_used", *ORDER_GAPS.keys(),
        "fulfillment_speed_category", "commitment_accuracy_category", "delivery_speed_category",
        "is_fast_fulfillment", "is_delayed_fulfillment", "is_on_time_commitment",
        "is_late_commitment", "is_fast_delivery", "is_slow_delivery",
        m.flag(F.col("returned_lines") > 0).alias("has_returns"),
    )


# ---------------------------------------------------------------------------
# Customer rollup
# ---------------------------------------------------------------------------

CUSTOMER_TIER = [(500000, "Platinum Customer"), (200000, "Gold Customer"),
                 (100000, "Silver Customer"), (50000, "Bronze Customer")]
CUSTOMER_TIER_DEFAULT = "Standard Customer"
CUSTOMER_FREQUENCY = [(20, "Frequent Buyer"), (10, "Regular Buyer"), (5, "Occasional Buyer")]
CUSTOMER_FREQUENCY_DEFAULT = "Infrequent Buyer"


def customer_aggregates(stg: Staging) -> DataFrame:
    """One row per o_custkey value (NULL is one group) with lifetime aggregates.

    Header-level and line-level aggregates are computed separately, each with
    a partial aggregate, and joined null-safely on the customer key; the line
    side is joined to headers first only to learn each line's customer.
    """
    headers = stg.orders.select("order_key", "customer_key", "order_date")
    by_orders = grouped(headers, "customer_key", [
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ], {
        "total_orders": "order_key",
        "years_active": F.year("order_date"),
        "months_active": F.month("order_date"),
    }, null_safe=True)
    lines = priced(stg.lineitem.join(headers.select("order_key", "customer_key"), "order_key", "inner"))
    by_lines = grouped(lines.withColumnRenamed("customer_key", "_line_customer"), "_line_customer", [
        F.count("line_number").alias("total_line_items"),
        F.sum("quantity").alias("_qty"),
        F.sum("_gross").alias("_gross"),
        F.sum("_disc").alias("_disc"),
        F.sum("_net").alias("_net"),
        F.sum("_tax").alias("_tax"),
        m.mean_of_decimal("quantity").alias("avg_quantity_per_line"),
        m.mean_of_decimal("extended_price").alias("avg_revenue_per_line"),
        m.count_if(F.col("return_flag") == "R").alias("total_returned_lines"),
        m.count_if(F.col("line_status") == "F").alias("total_filled_lines"),
    ], {
        "unique_products_ordered": "part_key",
        "unique_suppliers_used": "supplier_key",
    }, null_safe=True)
    joined = by_orders.join(by_lines, by_orders["customer_key"].eqNullSafe(by_lines["_line_customer"]),
                            "left").drop("_line_customer")
    zero = F.lit(0).cast("long")
    return joined.withColumns({c: F.coalesce(F.col(c), zero) for c in (
        "total_line_items", "unique_products_ordered", "unique_suppliers_used",
        "total_returned_lines", "total_filled_lines")})


def customer_order_rollup(stg: Staging) -> DataFrame:
    """Per ordering customer: lifetime orders, lines, money, span, rates and tiers."""
    c = customer_aggregates(stg)
    return c.select(
        "customer_key", "total_orders", "total_line_items",
        m.dbl("_qty").alias("total_quantity_ordered"),
        m.dbl("_gross").alias("total_gross_revenue"),
        m.dbl("_disc").alias("total_discount_amount"),
        m.dbl("_net").alias("total_net_revenue"),
        m.dbl("_tax").alias("total_tax_amount"),
        "unique_products_ordered", "unique_suppliers_used", "total_returned_lines",
        "total_filled_lines", "first_order_date", "last_order_date", "years_active",
        "months_active",
        m.ratio("_gross", "total_orders").alias("avg_order_value"),
        m.ratio("total_returned_lines", "total_line_items").alias("customer_return_rate"),
        m.ratio("total_filled_lines", "total_line_items").alias("customer_fill_rate"),
        m.above("_gross", CUSTOMER_TIER, CUSTOMER_TIER_DEFAULT).alias("customer_tier"),
        m.above("total_orders", CUSTOMER_FREQUENCY, CUSTOMER_FREQUENCY_DEFAULT).alias("frequency_tier"),
        m.flag(F.col("years_active") > 2).alias("is_long_term_customer"),
    )


# ---------------------------------------------------------------------------
# Supplier rollup
# ---------------------------------------------------------------------------

SUPPLIER_TIER = [(1000000, "Platinum Supplier"), (500000, "Gold Supplier"),
                 (200000, "Silver Supplier"), (100000, "Bronze Supplier")]
SUPPLIER_TIER_DEFAULT = "Standard Supplier"
SUPPLIER_FREQUENCY = [(50, "Frequent Supplier"), (20, "Regular Supplier"), (10, "Occasional Supplier")]
SUPPLIER_FREQUENCY_DEFAULT = "Infrequent Supplier"
CUSTOMER_REACH = [(20, "Wide Customer Base"), (10, "Moderate Customer Base"), (5, "Limited Customer Base")]
CUSTOMER_REACH_DEFAULT = "Narrow Customer Base"


def supplier_line_aggregates(stg: Staging) -> DataFrame:
    """Per l_suppkey: sales rollup over all its lines (orphans kept, with their orders if any)."""
    headers = stg.orders.select("order_key", "customer_key", "order_date")
    lines = priced(stg.lineitem.join(headers, "order_key", "left"))
    return grouped(lines, "supplier_key", [
        F.count("line_number").alias("total_line_items"),
        F.sum("quantity").alias("_qty"),
        F.sum("_gross").alias("_gross"),
        F.sum("_disc").alias("_disc"),
        F.sum("_net").alias("_net"),
        F.sum("_tax").alias("_tax"),
        m.mean_of_decimal("quantity").alias("avg_quantity_per_line"),
        m.mean_of_decimal("extended_price").alias("avg_revenue_per_line"),
        m.count_if(F.col("return_flag") == "R").alias("total_returned_lines"),
        m.count_if(F.col("line_status") == "F").alias("total_filled_lines"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ], {
        "total_orders": "order_key",
        "unique_products_supplied": "part_key",
        "unique_customers_served": "customer_key",
        "years_active": F.year("order_date"),
        "months_active": F.month("order_date"),
    })


def supplier_inventory(stg: Staging) -> DataFrame:
    """Per supplier in partsupp: offered parts, stock, cost range and stock value."""
    ps = stg.partsupp
    return ps.groupBy(F.col("supplier_key").alias("_inv_supplier")).agg(
        F.countDistinct("part_key").alias("total_products_available"),
        F.sum(F.col("available_quantity").cast("long")).alias("total_available_quantity"),
        m.mean_of_decimal("supply_cost").alias("avg_supply_cost"),
        F.min("supply_cost").cast("double").alias("min_supply_cost"),
        F.max("supply_cost").cast("double").alias("max_supply_cost"),
        F.sum(F.col("available_quantity") * F.col("supply_cost")).cast("double").alias("total_inventory_value"),
    )


def supplier_sales_inventory_base(stg: Staging) -> DataFrame:
    sales = supplier_line_aggregates(stg)
    inv = supplier_inventory(stg)
    return sales.join(inv, sales["supplier_key"].eqNullSafe(inv["_inv_supplier"]), "left").drop("_inv_supplier")


def supplier_sales_inventory(stg: Staging) -> DataFrame:
    """Per supplier with lines: sales rollup, inventory rollup, rates and tiers."""
    s = supplier_sales_inventory_base(stg)
    return s.select(
        "supplier_key", "total_orders", "total_line_items",
        m.dbl("_qty").alias("total_quantity_supplied"),
        m.dbl("_gross").alias("total_gross_revenue"),
        m.dbl("_net").alias("total_net_revenue"),
        "unique_products_supplied", "unique_customers_served", "total_returned_lines",
        "first_order_date", "last_order_date", "total_products_available",
        "total_available_quantity", "avg_supply_cost", "min_supply_cost", "max_supply_cost",
        "total_inventory_value",
        m.ratio("total_returned_lines", "total_line_items").alias("supplier_return_rate"),
        m.ratio("unique_products_supplied", "total_products_available").alias("product_utilization_rate"),
        m.above("_gross", SUPPLIER_TIER, SUPPLIER_TIER_DEFAULT).alias("supplier_tier"),
        m.above("total_orders", SUPPLIER_FREQUENCY, SUPPLIER_FREQUENCY_DEFAULT).alias("frequency_tier"),
        m.above("unique_customers_served", CUSTOMER_REACH, CUSTOMER_REACH_DEFAULT).alias("customer_reach_tier"),
    )
