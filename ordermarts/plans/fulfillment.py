"""Order performance mart: the line fulfilment fact, the order summary and
the fulfilment-by-volume report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermarts.functions import measures as m
from ordermarts.functions.calendar import Calendar, join_calendar
from ordermarts.operators.lookups import with_lookups
from ordermarts.operators.surrogate_key import with_row_id, with_surrogate_key
from ordermarts.plans import rollups as r
from ordermarts.sources.staging import Staging

_CAL7 = ("year", "quarter", "month", "month_name", "quarter_name", "day_type", "season")
_ROLES = ("order", "ship", "commit", "receipt")


def _orders_with_customer(stg: Staging, customer_geo: DataFrame) -> DataFrame:
    """Order headers with the customer's geography, joined at order grain."""
    g = customer_geo.select(
        F.col("customer_key").alias("_geo_customer"),
        F.col("nation_key").alias("customer_nation_key"), "customer_name", "customer_address",
        "customer_phone", "account_balance", F.col("segment_code").alias("customer_segment"),
        F.col("nation_name").alias("customer_nation"), F.col("region_name").alias("customer_region"))
    o = stg.orders.select("order_key", "customer_key", "order_date", "order_status",
                          "order_priority", "clerk", "ship_priority")
    return o.join(g, o["customer_key"] == g["_geo_customer"], "left").drop("_geo_customer")


def fact_order_fulfillment(stg: Staging, customer_geo: DataFrame, supplier_dim: DataFrame,
                           calendar: Calendar = Calendar(), keyed: bool = True) -> DataFrame:
    """Per line (orphans kept): customer, supplier, part, four calendar roles,
    five lead times, service classes, lane, priority, ship method and a key."""
    orders = _orders_with_customer(stg, customer_geo)
    sd = supplier_dim.select(
        "supplier_key", F.col("nation_key").alias("supplier_nation_key"), "supplier_name", "supplier_address",
        "supplier_phone", F.col("account_balance").alias("supplier_account_balance"),
        F.col("nation_name").alias("supplier_nation"), F.col("region_name").alias("supplier_region"))
    pd_ = stg.part.select("part_key", "part_name", "manufacturer", "brand", "part_type", "part_size",
                          "container", F.col("retail_price").alias("list_price"))
    # Lines are numbered while still narrow: every lookup below is a left
    # join on a unique key (orders, customers, suppliers, parts), so it keeps
    # one row per line and the numbers stay 1..N.
    lines = with_surrogate_key(with_row_id(stg.lineitem.drop("line_comment")),
                               ["order_key", "line_number", "part_key", "supplier_key", "extended_price"],
                               "order_fulfillment_fact_key", keyed=keyed)
    li = with_lookups(lines, "order_key", {"part_key": pd_, "supplier_key": sd, "order_key": orders}, stg.lineitem)
    for role in _ROLES:
        li = join_calendar(li, calendar, role, f"{role}_date", _CAL7)
    gaps = {
        "order_to_ship_days": m.days_between("order_date", "ship_date"),
        "order_to_commit_days": m.days_between("order_date", "commit_date"),
        "order_to_receipt_days": m.days_between("order_date", "receipt_date"),
        "commit_to_ship_days": m.days_between("commit_date", "ship_date"),
        "ship_to_receipt_days": m.days_between("ship_date", "receipt_date"),
    }
    li = li.withColumns(gaps)
    flags = m.speed_flags("order_to_ship_days", "commit_to_ship_days", "ship_to_receipt_days")
    cn, sn = F.col("customer_nation"), F.col("supplier_nation")
    cr, sr = F.col("customer_region"), F.col("supplier_region")
    return li.select(
        "order_fulfillment_fact_key", "order_key", "line_number", "part_key", "supplier_key",
        "customer_key", *[f"{role}_date_key" for role in _ROLES], "customer_nation_key", "supplier_nation_key",
        "customer_name", "customer_address", "customer_phone", "account_balance",
        "customer_segment", "customer_nation", "customer_region", "supplier_name",
        "supplier_address", "supplier_phone", "supplier_account_balance", "supplier_nation",
        "supplier_region", "part_name", "manufacturer", "brand", "part_type", "part_size",
        "container", "list_price", "order_status", "order_priority", "clerk", "ship_priority",
        "ship_instruct", "ship_mode",
        *[f"{role}_{c}" for role in _ROLES for c in _CAL7],
        "quantity",
        m.dbl(m.gross_revenue()).alias("gross_revenue"),
        m.dbl(m.discount_amount()).alias("discount_amount"),
        m.dbl(m.net_revenue()).alias("net_revenue"),
        m.dbl(m.tax_amount()).alias("tax_amount"),
        *gaps.keys(),
        m.fulfillment_speed("order_to_ship_days").alias("fulfillment_speed_category"),
        m.commitment_accuracy("commit_to_ship_days").alias("commitment_accuracy_category"),
        m.delivery_speed("ship_to_receipt_days").alias("delivery_speed_category"),
        m.flag(F.col("return_flag") == "R").alias("is_returned"),
        m.flag(F.col("line_status") == "F").alias("is_filled"),
        *[flags[k].alias(k) for k in ("is_fast_fulfillment", "is_on_time_commitment",
                                      "is_fast_delivery", "is_delayed_fulfillment",
                                      "is_late_commitment", "is_slow_delivery")],
        m.flag(cn != sn).alias("is_international_order"),
        m.flag(cr != sr).alias("is_interregional_order"),
        m.ladder([(cn == sn, "Domestic"), (cr == sr, "Intra-Regional")], "Inter-Regional").alias("order_geography_type"),
        m.order_size_category().alias("order_size_category"),
        m.priority_category().alias("priority_category"),
        m.shipping_method_category().alias("shipping_method_category"),
    )


VOLUME_ORDER = [(300, "Large Volume Order"), (100, "Medium Volume Order")]
VOLUME_ORDER_DEFAULT = "Small Volume Order"
VALUE_ORDER = [(100000, "High Value Order"), (50000, "Medium Value Order")]


def order_summary_base(stg: Staging, key: str | None = None, keyed: bool = True,
                       customers: DataFrame | None = None) -> DataFrame:
    """Every order header with its line aggregates and first/last lead times.

    With ``key`` the headers are numbered (as ``key``) while still narrow,
    before the line aggregates and lookups join them. ``customers`` join them by
    ``_geo_customer`` before the line aggregates, which are wider.
    """
    headers = stg.orders.select("order_key", "customer_key", "order_date", "order_status",
                                "order_priority", "clerk", "ship_priority")
    if key is not None:
        headers = with_surrogate_key(headers, ["order_key"], key, keyed=keyed)
    if customers is not None:
        headers = headers.join(customers, headers["customer_key"] == customers["_geo_customer"], "left").drop("_geo_customer")
    return r.with_order_gaps(r.orders_with_line_aggregates(headers, stg.lineitem))


def fact_order_summary(stg: Staging, customer_geo: DataFrame, calendar: Calendar = Calendar(), keyed: bool = True) -> DataFrame:
    """Per order: customer and calendar attributes, line rollup, nine lead
    times, nine classes, eleven flags and a surrogate key."""
    g = customer_geo.select(
        F.col("customer_key").alias("_geo_customer"), "nation_key", "region_key",
        "customer_name", "customer_address", "customer_phone", "account_balance",
        F.col("segment_code").alias("customer_segment"),
        F.col("nation_name").alias("customer_nation"), F.col("region_name").alias("customer_region"))
    o = order_summary_base(stg, "order_summary_fact_key", keyed, g)
    o = join_calendar(o, calendar, "order", "order_date", _CAL7)
    return_rate = m.ratio("returned_lines", "line_item_count")
    fill_rate = m.ratio("filled_lines", "line_item_count")
    return o.select(
        "order_summary_fact_key", "order_key", "customer_key", "order_date_key", "nation_key", "region_key",
        "customer_name", "customer_address", "customer_phone", "account_balance",
        "customer_segment", "customer_nation", "customer_region", "order_status",
        "order_priority", "clerk", "ship_priority", *[f"order_{c}" for c in _CAL7],
        "line_item_count", *r.money_columns(), "unique_products", "unique_suppliers",
        "returned_lines", "filled_lines", "avg_line_quantity", "avg_line_revenue",
        "shipping_methods_used", "shipping_instructions_used", *r.ORDER_GAPS.keys(),
        m.ratio("_qty", "line_item_count").alias("avg_quantity_per_line"),
        m.ratio("_gross", "line_item_count").alias("avg_revenue_per_line"),
        m.ratio("_disc", "_gross").alias("order_discount_rate"),
        return_rate.alias("order_return_rate"),
        fill_rate.alias("order_fill_rate"),
        "fulfillment_speed_category", "commitment_accuracy_category", "delivery_speed_category",
        m.above("_qty", VOLUME_ORDER, VOLUME_ORDER_DEFAULT).alias("volume_category"),
        m.above("_gross", VALUE_ORDER, "Low Value Order").alias("value_category"),
        m.above("line_item_count", r.COMPLEXITY, "Simple Order").alias("complexity_category"),
        m.above("unique_products", [(1, "Multi-Product")], "Single Product").alias("product_diversity_category"),
        m.above("unique_suppliers", [(1, "Multi-Supplier")], "Single Supplier").alias("supplier_diversity_category"),
        m.priority_category().alias("priority_category"),
        "is_fast_fulfillment", "is_on_time_commitment", "is_fast_delivery",
        "is_delayed_fulfillment", "is_late_commitment", "is_slow_delivery",
        m.flag(F.col("returned_lines") > 0).alias("has_returns"),
        m.flag(return_rate > 0.1).alias("has_high_return_rate"),
        m.flag(fill_rate < 0.8).alias("has_low_fill_rate"),
        m.flag(F.col("unique_suppliers") > 1).alias("is_multi_supplier_order"),
        m.flag(F.col("unique_products") > 1).alias("is_multi_product_order"),
    )


def fulfillment_by_volume(stg: Staging) -> DataFrame:
    """Per order volume class: mean days to first shipment, mean shipping
    days, order count and mean (unweighted) return rate."""
    o = order_summary_base(stg)
    classes = o.select(
        m.above("_qty", VOLUME_ORDER, VOLUME_ORDER_DEFAULT).alias("volume_category"),
        "order_to_first_ship_days", "first_ship_to_receipt_days",
        m.ratio("returned_lines", "line_item_count").alias("_return_rate"))
    g = classes.groupBy("volume_category").agg(
        F.avg("order_to_first_ship_days").alias("avg_fulfillment_days"),
        F.avg("first_ship_to_receipt_days").alias("avg_shipping_days"),
        F.count(F.lit(1)).alias("order_count"),
        F.avg("_return_rate").alias("avg_return_rate"))
    # At most three classes: the numbering window runs on three rows.
    order = [F.col("avg_fulfillment_days").asc_nulls_last(), F.col("volume_category")]
    return g.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("sort_order"),
                    "volume_category", "avg_fulfillment_days", "avg_shipping_days",
                    "order_count", "avg_return_rate")
