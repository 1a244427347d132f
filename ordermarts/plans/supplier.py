"""Supplier analytics mart: line margins, the supplier performance fact, the
supplier summary (sales joined to inventory) and the supplier dashboard.

Unlike the revenue facts, these keep lines without an order or an offer.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermarts.functions import measures as m
from ordermarts.functions.calendar import Calendar, join_calendar
from ordermarts.operators.lookups import with_lookups
from ordermarts.operators.surrogate_key import with_row_id, with_surrogate_key
from ordermarts.plans import rollups as r
from ordermarts.sources.staging import Staging


def supplier_lines(stg: Staging) -> DataFrame:
    """Every line with its order (if any) and each matching offer (if any).

    A repeated (part, supplier) offer yields one row per offer, as the left
    join defines. ``_row_id`` tells copies of a line apart.
    """
    o = stg.orders.select("order_key", "order_date", "order_status", "order_priority")
    ps = stg.partsupp.select("part_key", "supplier_key", "available_quantity", "supply_cost")
    return (with_row_id(stg.lineitem).join(o, "order_key", "left")
            .join(ps, ["part_key", "supplier_key"], "left"))


def with_line_money(lines: DataFrame) -> DataFrame:
    """Supplied lines with the exact decimals ``_gross`` .. ``_margin``. These are wide: add
    them after the last shuffle."""
    return lines.withColumns({
        "_gross": m.gross_revenue(),
        "_disc": m.discount_amount(),
        "_net": m.net_revenue(),
        "_tax": m.tax_amount(),
        "_cost": F.col("supply_cost") * F.col("quantity"),
    }).withColumn("_margin", F.col("_net") - F.col("_cost"))


MARGIN = [(0.3, "High Margin"), (0.15, "Medium Margin")]


def line_margin_measures() -> dict:
    """Money, margin, markup, stock use and their classes of a supplied line."""
    margin_pct = m.ratio_nonzero("_margin", "_net")
    gross = F.col("_gross")
    avail, qty = F.col("available_quantity"), F.col("quantity")
    return {
        "gross_revenue": m.dbl("_gross"),
        "discount_amount": m.dbl("_disc"),
        "net_revenue": m.dbl("_net"),
        "tax_amount": m.dbl("_tax"),
        "total_supplier_cost": m.dbl("_cost"),
        "margin": m.dbl("_margin"),
        "margin_pct": margin_pct,
        "unit_price": m.ratio("_gross", "quantity"),
        "net_unit_price": m.ratio("_net", "quantity"),
        "unit_cost": m.ratio("_cost", "quantity"),
        "margin_per_unit": m.ratio("_margin", "quantity"),
        "markup_ratio": m.ratio("_gross", "supply_cost"),
        "utilization_rate": m.ratio("quantity", "available_quantity"),
        "is_returned": m.flag(F.col("return_flag") == "R"),
        "is_filled": m.flag(F.col("line_status") == "F"),
        "margin_category": m.above(margin_pct, MARGIN, "Low Margin"),
        "order_size_category": m.order_size_category(),
        # Exact: unit cost against a share of the line total, in decimals.
        "markup_category": m.ladder(
            [(F.col("supply_cost") < gross * F.lit(Decimal("0.5")), "High Markup"),
             (F.col("supply_cost") < gross * F.lit(Decimal("0.7")), "Medium Markup")], "Low Markup"),
        "availability_category": m.ladder(
            [(avail > qty * 2, "High Availability"), (avail > qty, "Medium Availability")],
            "Low Availability"),
    }


def _pick(measures: dict, names: list[str]) -> list:
    return [measures[n].alias(n) for n in names]


def supplier_line_margins(stg: Staging) -> DataFrame:
    """Per line (orphans kept) and matching offer: margin, markup, stock use
    and their classes."""
    li = with_line_money(supplier_lines(stg))
    return li.select(
        "order_key", "line_number", "supplier_key", "part_key", "quantity",
        "available_quantity", "supply_cost",
        *_pick(line_margin_measures(), [
            "gross_revenue", "discount_amount", "net_revenue", "tax_amount",
            "total_supplier_cost", "margin", "margin_pct", "markup_ratio", "utilization_rate",
            "is_returned", "is_filled", "margin_category", "markup_category",
            "availability_category", "order_size_category"]))


_CAL7 = ("year", "quarter", "month", "month_name", "quarter_name", "day_type", "season")


def fact_supplier_performance(stg: Staging, supplier_dim: DataFrame, calendar: Calendar = Calendar(), keyed: bool = True) -> DataFrame:
    """Per supplied line: supplier, part, order and calendar attributes,
    margin, markup, stock use, four classes and a surrogate key."""
    # Numbered after the offer join (offers may repeat) and before the
    # supplier and part lookups, which are left joins on unique keys.
    li = with_surrogate_key(
        supplier_lines(stg).drop("line_comment", "commit_date", "receipt_date", "ship_instruct", "ship_mode"),
        ["supplier_key", "order_key", "line_number"], "supplier_performance_fact_key", keyed=keyed)
    sd = supplier_dim.select(
        "supplier_key", "nation_key", "region_key",
        "supplier_name", "supplier_address", "supplier_phone", "account_balance",
        F.col("nation_name").alias("supplier_nation"), F.col("region_name").alias("supplier_region"))
    pd_ = stg.part.select("part_key", "part_name", "manufacturer", "brand", "part_type", "part_size",
                          "container", F.col("retail_price").alias("list_price"))
    # By part: one supplier may have a large share of all lines.
    li = with_line_money(with_lookups(li, "part_key", {"supplier_key": sd, "part_key": pd_}, stg.lineitem))
    li = join_calendar(li, calendar, "order", "order_date", _CAL7)
    li = join_calendar(li, calendar, "ship", "ship_date", _CAL7)
    measures = line_margin_measures()
    return li.select(
        "supplier_performance_fact_key", "supplier_key", "order_key", "line_number", "part_key",
        "order_date_key", "ship_date_key",
        "nation_key", "region_key", "supplier_name", "supplier_address", "supplier_phone",
        "account_balance", "supplier_nation", "supplier_region", "part_name", "manufacturer",
        "brand", "part_type", "part_size", "container", "list_price", "order_status",
        "order_priority", *[f"order_{c}" for c in _CAL7], *[f"ship_{c}" for c in _CAL7],
        "quantity",
        *_pick(measures, ["gross_revenue", "discount_amount", "net_revenue", "tax_amount"]),
        "available_quantity", "supply_cost",
        *_pick(measures, [
            "total_supplier_cost", "margin", "margin_pct", "unit_price", "net_unit_price",
            "unit_cost", "margin_per_unit", "markup_ratio", "utilization_rate", "is_returned",
            "is_filled", "margin_category", "order_size_category", "markup_category",
            "availability_category"]),
    )


SUPPLIER_VOLUME = [(5000, "High Volume"), (2000, "Medium Volume"), (500, "Low Volume")]
PORTFOLIO = [(20, "Diverse Portfolio"), (10, "Varied Portfolio"), (5, "Moderate Portfolio")]


def fact_supplier_summary(stg: Staging, supplier_dim: DataFrame, calendar: Calendar = Calendar(), keyed: bool = True) -> DataFrame:
    """Per supplier with lines: sales rollup joined to inventory rollup, nine
    ratios, five tiers, six flags and a surrogate key."""
    # Only the keys are numbered: the numbering reads its rows twice, and totals cost more.
    keys = with_surrogate_key(stg.lineitem.select("supplier_key").distinct(), ["supplier_key"],
                              "supplier_summary_fact_key", keyed=keyed).withColumnRenamed("supplier_key", "_numbered")
    s = r.supplier_sales_inventory_base(stg)
    s = s.join(keys, s["supplier_key"].eqNullSafe(keys["_numbered"])).drop("_numbered")
    sd = supplier_dim.select(
        F.col("supplier_key").alias("_dim_supplier"), "nation_key", "region_key",
        "supplier_name", "supplier_address", "supplier_phone", "account_balance",
        F.col("nation_name").alias("supplier_nation"), F.col("region_name").alias("supplier_region"))
    s = s.join(sd, s["supplier_key"] == sd["_dim_supplier"], "left").drop("_dim_supplier")
    s = join_calendar(s, calendar, "first_order", "first_order_date", ())
    s = join_calendar(s, calendar, "last_order", "last_order_date", ())
    return_rate = m.ratio("total_returned_lines", "total_line_items")
    fill_rate = m.ratio("total_filled_lines", "total_line_items")
    return s.select(
        "supplier_summary_fact_key", "supplier_key", "nation_key", "region_key",
        "first_order_date_key", "last_order_date_key",
        "supplier_name", "supplier_address", "supplier_phone", "account_balance",
        "supplier_nation", "supplier_region", "total_orders", "total_line_items",
        m.dbl("_qty").alias("total_quantity_supplied"),
        m.dbl("_gross").alias("total_gross_revenue"),
        m.dbl("_disc").alias("total_discount_amount"),
        m.dbl("_net").alias("total_net_revenue"),
        m.dbl("_tax").alias("total_tax_amount"),
        "unique_products_supplied", "unique_customers_served", "total_returned_lines",
        "total_filled_lines", "first_order_date", "last_order_date", "avg_quantity_per_line",
        "avg_revenue_per_line", "years_active", "months_active", "total_products_available",
        "total_available_quantity", "avg_supply_cost", "min_supply_cost", "max_supply_cost",
        "total_inventory_value",
        m.ratio("_gross", "total_orders").alias("avg_order_value"),
        m.ratio("_qty", "total_orders").alias("avg_order_quantity"),
        m.ratio("_qty", "total_line_items").alias("avg_quantity_per_line_item"),
        m.ratio("_gross", "total_line_items").alias("avg_revenue_per_line_item"),
        m.ratio("_disc", "_gross").alias("supplier_discount_rate"),
        return_rate.alias("supplier_return_rate"),
        fill_rate.alias("supplier_fill_rate"),
        m.ratio("total_orders", "years_active").alias("orders_per_year"),
        m.ratio("_gross", "years_active").alias("revenue_per_year"),
        m.ratio("unique_products_supplied", "total_products_available").alias("product_utilization_rate"),
        m.above("_gross", r.SUPPLIER_TIER, r.SUPPLIER_TIER_DEFAULT).alias("supplier_tier"),
        m.above("_qty", SUPPLIER_VOLUME, "Minimal Volume").alias("volume_tier"),
        m.above("total_orders", r.SUPPLIER_FREQUENCY, r.SUPPLIER_FREQUENCY_DEFAULT).alias("frequency_tier"),
        m.above("unique_products_supplied", PORTFOLIO, "Limited Portfolio").alias("portfolio_tier"),
        m.above("unique_customers_served", r.CUSTOMER_REACH, r.CUSTOMER_REACH_DEFAULT).alias("customer_reach_tier"),
        m.flag(F.col("_qty") > 1000).alias("is_high_volume_supplier"),
        m.flag(F.col("_gross") > 500000).alias("is_high_value_supplier"),
        m.flag(return_rate > 0.1).alias("has_high_return_rate"),
        m.flag(fill_rate < 0.8).alias("has_low_fill_rate"),
        m.flag(F.col("years_active") > 2).alias("is_long_term_supplier"),
        m.flag(F.col("unique_customers_served") > 10).alias("has_broad_customer_base"),
    )


def supplier_dashboard(stg: Staging, sales_inventory: DataFrame, n: int = 10,
                       min_orders: int = 10) -> DataFrame:
    """Top ``n`` suppliers with more than ``min_orders`` orders by net revenue."""
    order = [F.col("total_net_revenue").desc_nulls_last(), F.col("supplier_key").asc_nulls_last()]
    top = (sales_inventory.filter(F.col("total_orders") > min_orders)
           .orderBy(*order).limit(n)
           .select("supplier_key", "total_orders", "total_net_revenue", "unique_customers_served",
                   "supplier_return_rate"))
    nations = F.broadcast(stg.nation.select(F.col("nation_key").alias("_nation"),
                                            F.col("nation_name").alias("supplier_nation")))
    names = stg.supplier.select(F.col("supplier_key").alias("_supplier"), "supplier_name",
                                F.col("nation_key").alias("_supplier_nation"))
    named = (top.join(names, top["supplier_key"] == names["_supplier"], "left")
             .join(nations, F.col("_supplier_nation") == nations["_nation"], "left"))
    return named.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "supplier_key", "supplier_name", "total_orders", "total_net_revenue",
        "unique_customers_served", "supplier_return_rate", "supplier_nation")
