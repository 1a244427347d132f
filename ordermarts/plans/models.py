"""The 27 built tables: their layer, inputs, builder and description.

``Inputs`` resolves a model's inputs either lazily from the sources (one
Spark plan per output) or from tables already published by the refresh job,
which cuts lineage at every layer boundary.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermarts.functions.calendar import Calendar, dim_date
from ordermarts.plans import customer, enrich, fulfillment, revenue, supplier
from ordermarts.plans.publish import schema_name
from ordermarts.session import configured_checkpoint_dir
from ordermarts.sources.reader import load_sources
from ordermarts.sources.staging import STAGING_RENAMES, Staging, stage


@dataclass(frozen=True)
class Model:
    name: str
    layer: str
    reads: tuple[str, ...]
    build: Callable[["Inputs"], DataFrame]
    description: str


class Inputs:
    """Resolves model inputs by name: built lazily, or read from the catalog."""

    def __init__(self, spark: SparkSession, base_dir: str | None = None, published: bool = False,
                 sources: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.published = published
        self._sources = sources
        self._cache: dict[str, DataFrame] = {}

    def sources(self) -> dict[str, DataFrame]:
        if self._sources is None:
            self._sources = load_sources(self.spark, self.base_dir)
        return self._sources

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            model = MODELS[name]
            if self.published:
                self._cache[name] = self.spark.table(f"`{schema_name(model.layer, self.spark)}`.`{name}`")
            else:
                self._cache[name] = model.build(self)
        return self._cache[name]

    def priced(self) -> DataFrame:
        """Priced lines with their lookups, shared by three revenue facts.

        When reading published tables and the session names a checkpoint
        folder, the joined lines are numbered and stored there once, so the three
        facts read them instead of repeating the joins and the numbering. They are
        stored as Parquet, which takes a fraction of the room of a checkpoint.
        """
        if "_priced" not in self._cache:
            df = revenue.priced_lines(self.staging(), customer_geo=self.table("int_customer_geo"),
                                      supplier_dim=self.table("dim_supplier"))
            folder = configured_checkpoint_dir(self.spark) if self.published else None
            if folder:
                path = f"{folder.rstrip('/')}/priced-lines-{uuid.uuid4().hex}"
                df = revenue.numbered_lines(df)
                df.write.option("compression", "zstd").parquet(path)
                df = revenue.with_money(self.spark.read.schema(df.schema).parquet(path))
            self._cache["_priced"] = df
        return self._cache["_priced"]

    def use(self, name: str, df: DataFrame) -> None:
        """Serve ``name`` from ``df`` (such as its freshly published copy) from now on."""
        self._cache[name] = df

    def staging(self) -> Staging:
        def later(name: str):
            return lambda: self.table(name)
        return Staging(customers=later("stg_customers"), orders=later("stg_orders"),
                       lineitem=later("stg_lineitem"), part=later("stg_part"),
                       partsupp=later("stg_partsupp"), supplier=later("stg_supplier"),
                       nation=later("stg_nation"), region=later("stg_region"))


def _staged(model: str) -> Callable[[Inputs], DataFrame]:
    source = STAGING_RENAMES[model][0]
    return lambda i: stage(i.sources()[source], model)


def _priced(i: Inputs) -> DataFrame:
    return i.priced()


def _clv_from_order_fact(i: Inputs) -> DataFrame:
    # The stored order fact holds net totals as doubles; each is an exact
    # decimal of scale 4, so casting back recovers it and the sum stays exact.
    orders = i.table("fact_customer_orders").select(
        "customer_key", "order_key", F.col("total_net_revenue").cast("decimal(18,4)").alias("_net"))
    return customer.customer_lifetime_value(orders)


STAGING = "STAGING"
INTERMEDIATE = "INTERMEDIATE"
DIMENSIONS = "DIMENSIONS"
REVENUE = "REVENUE_PRICING_MART"
CUSTOMER = "CUSTOMER_ANALYTICS_MART"
SUPPLIER = "SUPPLIER_ANALYTICS_MART"
ORDER = "ORDER_PERFORMANCE_MART"

_MODELS = [
    Model("stg_customers", STAGING, ("customers",), _staged("stg_customers"),
          "One row per customer as delivered by the source, with this library's column names; base of all customer tables."),
    Model("stg_orders", STAGING, ("order_headers",), _staged("stg_orders"),
          "One row per order header as delivered by the source, with this library's column names; base of all order tables."),
    Model("stg_lineitem", STAGING, ("order_lines",), _staged("stg_lineitem"),
          "One row per delivered order line, repeats included, with this library's column names; base of all revenue figures."),
    Model("stg_part", STAGING, ("parts",), _staged("stg_part"),
          "One row per part as delivered by the source, with this library's column names; base of the product dimension."),
    Model("stg_partsupp", STAGING, ("partsupp",), _staged("stg_partsupp"),
          "One row per offer of a part by a supplier, with this library's column names; gives costs and stock."),
    Model("stg_supplier", STAGING, ("suppliers",), _staged("stg_supplier"),
          "One row per supplier as delivered by the source, with this library's column names; base of all supplier tables."),
    Model("stg_nation", STAGING, ("nations",), _staged("stg_nation"),
          "One row per nation as delivered by the source; links customers and suppliers to regions."),
    Model("stg_region", STAGING, ("regions",), _staged("stg_region"),
          "One row per world region as delivered by the source; names the regions of nations."),
    Model("int_customer_geo", INTERMEDIATE, ("stg_customers", "stg_nation", "stg_region"),
          lambda i: enrich.int_customer_geo(i.staging()),
          "One row per customer with nation and region; gives the marts each customer's place and industry."),
    Model("int_lineitem_orders", INTERMEDIATE, ("stg_lineitem", "stg_orders"),
          lambda i: enrich.int_lineitem_orders(i.staging()),
          "One row per order line that has an order header, with that header; lets line figures be read by order."),
    Model("int_product_supplier_cost", INTERMEDIATE, ("stg_part", "stg_partsupp", "stg_supplier"),
          lambda i: enrich.int_product_supplier_cost(i.staging()),
          "One row per supply offer with its part and supplier; the catalogue from which costs are taken."),
    Model("dim_customers", DIMENSIONS, ("int_customer_geo",),
          lambda i: enrich.dim_customers(i.table("int_customer_geo")),
          "One row per customer with place and industry, to group and filter facts by customer."),
    Model("dim_product", DIMENSIONS, ("stg_part",), lambda i: enrich.dim_product(i.staging()),
          "One row per part with its attributes, to group and filter facts by product."),
    Model("dim_supplier", DIMENSIONS, ("stg_supplier", "stg_nation", "stg_region"),
          lambda i: enrich.dim_supplier(i.staging()),
          "One row per supplier with nation and region, to group and filter facts by supplier."),
    Model("dim_geo", DIMENSIONS, ("stg_nation", "stg_region"), lambda i: enrich.dim_geo(i.staging()),
          "One row per nation with its region, to group and filter facts by place."),
    Model("dim_date", DIMENSIONS, (), lambda i: dim_date(i.spark),
          "One row per day from 1990-01-01 on, with its calendar attributes, to group and filter facts by time."),
    Model("fact_line_pricing_analysis", REVENUE, ("int_lineitem_orders", "int_product_supplier_cost"),
          lambda i: revenue.fact_line_pricing_analysis(i.staging()),
          "One row per order line with an order and a supply offer, with revenue, cost and margin; to see what a sale earns."),
    Model("fact_order_lines", REVENUE,
          ("fact_line_pricing_analysis", "int_customer_geo", "dim_supplier", "dim_product", "dim_date"),
          lambda i: revenue.fact_order_lines(i.staging(), Calendar(), _priced(i)),
          "One row per order line with an order and a supply offer, with places, product and dates; the main table for sales reports."),
    Model("fact_pricing_analysis", REVENUE, ("fact_line_pricing_analysis", "dim_product", "int_customer_geo"),
          lambda i: revenue.fact_pricing_analysis(i.staging(), _priced(i)),
          "One row per order line with an order and a supply offer, with discounts and prices against list; to review pricing."),
    Model("fact_shipping_analysis", REVENUE,
          ("fact_line_pricing_analysis", "int_customer_geo", "dim_supplier", "dim_date"),
          lambda i: revenue.fact_shipping_analysis(i.staging(), Calendar(), _priced(i)),
          "One row per order line with an order and a supply offer, with trade lane, season and size; to review shipping."),
    Model("fact_customer_orders", CUSTOMER, ("stg_orders", "stg_lineitem", "int_customer_geo", "dim_date"),
          lambda i: customer.fact_customer_orders(i.staging(), i.table("int_customer_geo"), Calendar()),
          "One row per order with its customer, totals and classes; to study what customers order."),
    Model("fact_customer_summary", CUSTOMER, ("stg_orders", "stg_lineitem", "int_customer_geo", "dim_date"),
          lambda i: customer.fact_customer_summary(i.staging(), i.table("int_customer_geo"), Calendar()),
          "One row per customer with orders, with totals, rates and tiers over all time; to compare customers."),
    Model("customer_lifetime_value", CUSTOMER, ("fact_customer_orders",), _clv_from_order_fact,
          "One row per customer with orders, with the revenue expected from them; to decide whom to look after."),
    Model("fact_supplier_performance", SUPPLIER,
          ("stg_lineitem", "stg_orders", "stg_partsupp", "dim_supplier", "dim_product", "dim_date"),
          lambda i: supplier.fact_supplier_performance(i.staging(), i.table("dim_supplier"), Calendar()),
          "One row per order line and matching supply offer, with margin, markup and stock use; to judge single deliveries."),
    Model("fact_supplier_summary", SUPPLIER,
          ("stg_lineitem", "stg_orders", "stg_partsupp", "dim_supplier", "dim_date"),
          lambda i: supplier.fact_supplier_summary(i.staging(), i.table("dim_supplier"), Calendar()),
          "One row per supplier with sales, with totals, stock, rates and tiers over all time; to compare suppliers."),
    Model("fact_order_fulfillment", ORDER,
          ("stg_lineitem", "stg_orders", "int_customer_geo", "dim_supplier", "dim_product", "dim_date"),
          lambda i: fulfillment.fact_order_fulfillment(i.staging(), i.table("int_customer_geo"),
                                                       i.table("dim_supplier"), Calendar()),
          "One row per order line, also without an order header, with lead times and service classes; to find late deliveries."),
    Model("fact_order_summary", ORDER, ("stg_orders", "stg_lineitem", "int_customer_geo", "dim_date"),
          lambda i: fulfillment.fact_order_summary(i.staging(), i.table("int_customer_geo"), Calendar()),
          "One row per order with totals, first and last lead times and flags; to follow how whole orders are served."),
]

MODELS: dict[str, Model] = {m.name: m for m in _MODELS}

# Build order: layers in turn; the four marts form one layer after the dimensions.
LAYERS: list[tuple[str, list[str]]] = [
    ("STAGING", [m.name for m in _MODELS if m.layer == STAGING]),
    ("INTERMEDIATE", [m.name for m in _MODELS if m.layer == INTERMEDIATE]),
    ("DIMENSIONS", [m.name for m in _MODELS if m.layer == DIMENSIONS]),
    ("MARTS", [m.name for m in _MODELS if m.layer in (REVENUE, CUSTOMER, SUPPLIER, ORDER)]),
]

MART_SCHEMAS = (REVENUE, CUSTOMER, SUPPLIER, ORDER)
