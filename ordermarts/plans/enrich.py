"""Intermediate joins and conformed dimensions.

Nations and regions are fixed reference tables (25 and 5 rows), so their
lookups are broadcast. Customer, supplier and part tables grow with the data;
their joins are left to Spark, which broadcasts them only when their measured
size is under the broadcast threshold and otherwise shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermarts.sources.staging import Staging


def _nation_region(nation: DataFrame, region: DataFrame) -> DataFrame:
    """Nation key, name and comment with its region (NULL if the region is unknown)."""
    r = F.broadcast(region.select(
        F.col("region_key").alias("_r_key"), "region_name", "region_comment"))
    return (nation.join(r, nation["region_key"] == r["_r_key"], "left")
            .select(F.col("nation_key"), "nation_name", "nation_comment",
                    F.col("_r_key").alias("region_key"), "region_name", "region_comment"))


def _geo_lookup(nation: DataFrame, region: DataFrame) -> DataFrame:
    """Lookup keyed by ``_geo_nation`` with the looked-up nation and region keys."""
    geo = _nation_region(nation, region)
    return F.broadcast(geo.select(
        F.col("nation_key").alias("_geo_nation"), "nation_key", "nation_name",
        "region_key", "region_name"))


def int_customer_geo(stg: Staging) -> DataFrame:
    """Customers with nation and region; keys come from the lookup side."""
    c = stg.customers
    geo = _geo_lookup(stg.nation, stg.region)
    return (c.withColumnRenamed("nation_key", "_cust_nation")
            .join(geo, F.col("_cust_nation") == geo["_geo_nation"], "left")
            .select("customer_key", "customer_name", "customer_address", "customer_phone",
                    "account_balance", F.lower(F.col("market_segment")).alias("segment_code"),
                    "nation_key", "nation_name", "region_key", "region_name"))


def int_lineitem_orders(stg: Staging) -> DataFrame:
    """Lines with their order header; lines without an order are dropped."""
    li, o = stg.lineitem, stg.orders
    return (li.join(o.select("order_key", "customer_key", "order_date", "order_status",
                             "order_priority", "clerk", "ship_priority"), "order_key", "inner")
            .select("order_key", "line_number", "part_key", "supplier_key", "customer_key",
                    "order_date", "order_status", "order_priority", "clerk", "ship_priority",
                    "quantity", "extended_price", "discount", "tax", "return_flag",
                    "line_status", "ship_date", "commit_date", "receipt_date",
                    "ship_instruct", "ship_mode"))


def int_product_supplier_cost(stg: Staging) -> DataFrame:
    """Every offer whose part and supplier exist, with their attributes."""
    p, ps, s = stg.part, stg.partsupp, stg.supplier
    return (ps.select("part_key", "supplier_key", "supply_cost", "available_quantity")
            .join(p.select("part_key", "part_name", "manufacturer", "brand", "part_type",
                           "part_size", "container", "retail_price"), "part_key", "inner")
            .join(s.select("supplier_key", "supplier_name", "nation_key", "supplier_phone",
                           F.col("account_balance").alias("supplier_acctbal")),
                  "supplier_key", "inner")
            .select("part_key", "supplier_key", "part_name", "manufacturer", "brand",
                    "part_type", "part_size", "container", "retail_price", "supply_cost",
                    "available_quantity", "supplier_name", "nation_key", "supplier_phone",
                    "supplier_acctbal"))


def dim_customers(customer_geo: DataFrame) -> DataFrame:
    """Customer dimension: the geography join with the segment as ``market_segment``."""
    return customer_geo.select(
        "customer_key", "customer_name", "customer_address", "customer_phone",
        "account_balance", F.col("segment_code").alias("market_segment"),
        "nation_key", "nation_name", "region_key", "region_name")


def dim_product(stg: Staging) -> DataFrame:
    return stg.part.select("part_key", "part_name", "manufacturer", "brand", "part_type",
                           "part_size", "container", "retail_price", "part_comment")


def dim_supplier(stg: Staging) -> DataFrame:
    """Suppliers with nation and region; unknown nations give NULL geography."""
    s = stg.supplier
    geo = _geo_lookup(stg.nation, stg.region)
    return (s.withColumnRenamed("nation_key", "_supp_nation")
            .join(geo, F.col("_supp_nation") == geo["_geo_nation"], "left")
            .select("supplier_key", "supplier_name", "supplier_address", "supplier_phone",
                    "account_balance", "supplier_comment", "nation_key", "nation_name",
                    "region_key", "region_name"))


def dim_geo(stg: Staging) -> DataFrame:
    """One row per nation with its region."""
    return _nation_region(stg.nation, stg.region).select(
        "nation_key", "nation_name", "nation_comment", "region_key", "region_name",
        "region_comment")
