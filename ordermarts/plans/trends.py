"""Reports over time and across partners: revenue trends and their drivers, supplier
reliability, sourcing, cohorts, acquisition cost and products bought together.

Lines are reduced to one row per key first. Comparisons with an earlier period go by
calendar distance (a range window), so a missing period gives NULL, never a neighbour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermarts.functions import measures as m
from ordermarts.operators.surrogate_key import with_surrogate_key
from ordermarts.plans import enrich, revenue
from ordermarts.plans.rollups import priced
from ordermarts.sources.staging import Staging


def _orders_with_revenue(stg: Staging, *columns: str) -> DataFrame:
    """Every order header with the exact net revenue ``_net`` of its lines, 0 without lines."""
    net = priced(stg.lineitem).groupBy("order_key").agg(F.sum("_net").alias("_net"))
    orders = stg.orders.select("order_key", *columns).join(net, "order_key", "left")
    return orders.withColumn("_net", F.coalesce("_net", F.lit(0).cast(net.schema["_net"].dataType)))


def _earlier(value: str, group: str, period: str, distance: int) -> Column:
    """``value`` of the same ``group`` exactly ``distance`` periods before; NULL if that period has no row."""
    return F.max(value).over(Window.partitionBy(group).orderBy(period).rangeBetween(-distance, -distance))


def monthly_revenue_trend(stg: Staging) -> DataFrame:
    """Orders and net revenue per month and customer region, with the year to date and
    growth on the same month of the year before. Customers without a region form one group."""
    regions = enrich.int_customer_geo(stg).select("customer_key", F.col("region_name").alias("customer_region"))
    months = (_orders_with_revenue(stg, "customer_key", "order_date").join(regions, "customer_key", "left")
              .groupBy(F.trunc("order_date", "month").alias("order_month"), "customer_region")
              .agg(F.count("*").alias("total_orders"), F.sum("_net").alias("_net"))
              .withColumn("_year", F.year("order_month")).withColumn("_month", F.col("_year") * 12 + F.month("order_month")))
    this_year = Window.partitionBy("customer_region", "_year").orderBy("_month")
    before = m.dbl(_earlier("_net", "customer_region", "_month", 12))
    return (months.withColumn("revenue_year_to_date", m.dbl(F.sum("_net").over(this_year))).withColumn("revenue_year_ago", before)
            .select("order_month", "customer_region", "total_orders", m.dbl("_net").alias("net_revenue"), "revenue_year_to_date",
                    "revenue_year_ago", (m.ratio("_net", "revenue_year_ago") - 1).alias("growth_rate")))


def supplier_delivery_scorecard(lines: DataFrame) -> DataFrame:
    """Per supplier and year of shipping: on-time rate (at most three days after the commit
    date), mean delivery time, returns, change on the year before and rank within the year.

    Ranks come from one numbering of all rows by year and rate, spread over all tasks:
    a rate's rank is its first number less that of its year.
    """
    late = m.days_between("commit_date", "ship_date")
    delivery = m.days_between("ship_date", "receipt_date")
    years = lines.groupBy("supplier_key", F.year("ship_date").alias("ship_year")).agg(
        F.count("*").alias("shipped_lines"), F.try_divide(m.dbl(m.count_if(late <= 3)), m.dbl(F.count(late))).alias("on_time_rate"),
        F.avg(delivery).alias("avg_delivery_days"), (m.dbl(m.count_if(F.col("return_flag") == "R")) / F.count("*")).alias("return_rate"))
    numbered = with_surrogate_key(years.select("supplier_key", "ship_year", "on_time_rate").where("on_time_rate is not null"),
                                  ["ship_year", F.desc("on_time_rate"), "supplier_key"], "_number")
    firsts = numbered.groupBy("ship_year", "on_time_rate").agg(F.min("_number").alias("_first"))
    starts = firsts.groupBy("ship_year").agg(F.min("_first").alias("_start"))
    ranks = firsts.join(starts, "ship_year").select("ship_year", "on_time_rate", (F.col("_first") - F.col("_start") + 1).alias("reliability_rank"))
    change = F.col("on_time_rate") - _earlier("on_time_rate", "supplier_key", "ship_year", 1)
    return years.withColumn("on_time_rate_change", change).join(ranks, ["ship_year", "on_time_rate"], "left").select(
        "supplier_key", "ship_year", "shipped_lines", "on_time_rate", "avg_delivery_days", "return_rate", "on_time_rate_change", "reliability_rank")


def sourcing_savings(stg: Staging) -> DataFrame:
    """Per sold part and present supplier with a strictly cheaper one: what buying there would have saved.

    The cheapest supplier of a part is one mergeable minimum, so offers are never joined with themselves.
    """
    costs = stg.partsupp.groupBy("part_key", "supplier_key").agg(F.min("supply_cost").alias("unit_cost"))
    best = costs.groupBy("part_key").agg(F.min(F.struct("unit_cost", "supplier_key")).alias("best"))
    sold = stg.lineitem.groupBy("part_key", "supplier_key").agg(F.sum("quantity").alias("_quantity"))
    return (sold.join(costs, ["part_key", "supplier_key"]).join(best, "part_key").where(F.col("best.unit_cost") < F.col("unit_cost"))
            .select("part_key", "supplier_key", m.dbl("_quantity").alias("quantity_sold"), "unit_cost",
                    F.col("best.supplier_key").alias("best_supplier_key"), F.col("best.unit_cost").alias("best_unit_cost"),
                    m.dbl((F.col("unit_cost") - F.col("best.unit_cost")) * F.col("_quantity")).alias("potential_saving")))


def customer_cohort_retention(stg: Staging) -> DataFrame:
    """Per cohort (quarter of a customer's first order) and later quarter with orders of it:
    customers still buying, their revenue, and the cohort's revenue per customer so far."""
    quarter = F.year("order_date") * 4 + F.quarter("order_date") - 1
    active = (_orders_with_revenue(stg, "customer_key", "order_date").where("customer_key is not null")
              .groupBy("customer_key", quarter.alias("_quarter")).agg(F.sum("_net").alias("_net"))
              .withColumn("_first", F.min("_quarter").over(Window.partitionBy("customer_key"))))
    cohorts = active.groupBy("_first", (F.col("_quarter") - F.col("_first")).alias("quarters_since_first")).agg(
        F.count("*").alias("active_customers"), F.sum("_net").alias("_net"))
    so_far = Window.partitionBy("_first").orderBy("quarters_since_first")
    # All customers of a cohort order in its first quarter.
    return cohorts.withColumn("cohort_size", F.first("active_customers").over(so_far)).withColumn("_to_date", F.sum("_net").over(so_far)).select(
        F.format_string("%d-Q%d", F.floor(F.col("_first") / 4), F.col("_first") % 4 + 1).alias("cohort_quarter"), "quarters_since_first",
        "cohort_size", "active_customers", m.ratio("active_customers", "cohort_size").alias("retention_rate"),
        m.dbl("_net").alias("net_revenue"), m.ratio("_to_date", "cohort_size").alias("revenue_per_customer_to_date"))


def customer_acquisition_roi(stg: Staging, spend: DataFrame) -> DataFrame:
    """Per market segment and year: what winning customers cost, and what those won have earned since.

    A customer is won in the year of the first order. Bookings count for the customers
    of their segment won in the same calendar year; credit notes reduce them. Segments
    are compared without case and outer blanks; a missing one is a group of its own.
    Profit is the margin of all lines with an order and an offer. A year with bookings
    but no new customers keeps its row, so spend adds up to the bookings.
    """
    def segment(column: str) -> Column:
        return F.upper(F.trim(column)).alias("market_segment")

    first = stg.orders.where("customer_key is not null").groupBy("customer_key").agg(F.year(F.min("order_date")).alias("acquisition_year"))
    earned = revenue.fact_line_pricing_analysis(stg).groupBy("customer_key").agg(
        F.sum("net_revenue").alias("_revenue"), F.sum("margin").alias("_profit"))
    won = (first.join(stg.customers.select("customer_key", segment("market_segment")), "customer_key", "left")
           .join(earned, "customer_key", "left").groupBy("market_segment", "acquisition_year")
           .agg(F.count("*").alias("_won"), F.sum("_revenue").alias("_revenue"), F.sum("_profit").alias("_profit")))
    booked = spend.groupBy(segment("as_segment"), F.year("as_spenddate").alias("acquisition_year")).agg(F.sum("as_amount").alias("_spend"))
    both = won.withColumn("_spend", F.lit(None).cast(booked.schema["_spend"].dataType)).unionByName(
        booked.withColumns({"_won": F.lit(None).cast("long"), "_revenue": F.lit(None).cast("double"), "_profit": F.lit(None).cast("double")}))
    total = both.groupBy("market_segment", "acquisition_year").agg(
        F.coalesce(m.dbl(F.sum("_spend")), F.lit(0.0)).alias("acquisition_spend"), F.coalesce(F.sum("_won"), F.lit(0)).alias("customers_won"),
        F.coalesce(F.sum("_revenue"), F.lit(0.0)).alias("net_revenue"), F.coalesce(F.sum("_profit"), F.lit(0.0)).alias("profit"))
    return total.select(
        "market_segment", "acquisition_year", "acquisition_spend", "customers_won",
        m.ratio("acquisition_spend", "customers_won").alias("cost_per_customer"), "net_revenue", "profit",
        m.ratio("profit", "customers_won").alias("profit_per_customer"),
        m.ratio(F.col("profit") - F.col("acquisition_spend"), "acquisition_spend").alias("return_on_investment"))


def revenue_change_drivers(stg: Staging) -> DataFrame:
    """Per brand and year: how quantity, mean price and discount changed net revenue on the year before."""
    lines = (priced(stg.lineitem).join(stg.orders.select("order_key", "order_date"), "order_key")
             .join(stg.part.select("part_key", "brand"), "part_key", "left"))
    years = lines.groupBy("brand", F.year("order_date").alias("order_year")).agg(
        m.dbl(F.sum("quantity")).alias("q"), m.dbl(F.sum("_gross")).alias("g"), m.dbl(F.sum("_net")).alias("n"))
    years = years.withColumns({f"{name}0": _earlier(name, "brand", "order_year", 1) for name in "qgn"})
    known = (F.col("q") > 0) & (F.col("g") > 0) & (F.col("q0") > 0) & (F.col("g0") > 0)
    q, g, n, q0, g0, n0 = (F.col(name) for name in ("q", "g", "n", "q0", "g0", "n0"))

    def effect(value: Column, name: str) -> Column:
        return F.when(known, value).alias(name)

    return years.select("brand", "order_year", q.alias("quantity"), n.alias("net_revenue"), effect(n - n0, "revenue_change"),
                        effect((q - q0) * n0 / q0, "volume_effect"), effect((g - q * g0 / q0) * n0 / g0, "price_effect"),
                        effect(n - g * n0 / g0, "discount_effect"))


def products_bought_together(stg: Staging, min_orders: int = 3) -> DataFrame:
    """Pairs of parts that at least ``min_orders`` orders hold, with their lift over chance.

    Parts in fewer orders can't form such a pair and are left out before lines meet.
    """
    held = stg.lineitem.select("order_key", "part_key").distinct()
    orders = held.select("order_key").distinct().count()
    counts = held.groupBy("part_key").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders)
    often = held.join(counts, "part_key").select("order_key", "part_key")
    pairs = (often.withColumnRenamed("part_key", "part_key_a").join(often.withColumnRenamed("part_key", "part_key_b"), "order_key")
             .where("part_key_a < part_key_b").groupBy("part_key_a", "part_key_b").agg(F.count("*").alias("orders_together"))
             .where(F.col("orders_together") >= min_orders))
    named = counts.join(stg.part.select("part_key", "part_name"), "part_key", "left")
    for side in "ab":
        pairs = pairs.join(named.select(*(F.col(c).alias(f"{c}_{side}") for c in named.columns)), f"part_key_{side}")
    lift = m.dbl("orders_together") * orders / (m.dbl("orders_a") * m.dbl("orders_b"))
    return pairs.select("part_key_a", "part_key_b", "part_name_a", "part_name_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
