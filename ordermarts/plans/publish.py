"""Publishing built tables into layer schemas of the session catalog.

Each publish writes the rows to a new version folder under the schema's
location. The published name is a view of one version; pointing it at the next is a
single catalog step that changes rows and columns together. So readers
always find the old table or the new one, also where columns change, and never a
half-written folder. A stopped run leaves at most an unreferenced version folder
behind, which no view points to.

Table and column descriptions are stored in the catalog as comments.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def schema_name(layer: str | None, spark: SparkSession) -> str:
    """The layer's schema: the layer name trimmed and upper-cased, or the
    session's current schema when no layer is given."""
    base = layer if layer and layer.strip() else spark.catalog.currentDatabase()
    return base.strip().upper()


def _quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Published:
    schema: str
    table: str
    location: str
    row_count: int


def ensure_schema(spark: SparkSession, schema: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(schema)}")
    return spark.catalog.getDatabase(schema).locationUri


def publish_table(spark: SparkSession, df: DataFrame, table: str, layer: str | None = None,
                  table_comment: str | None = None,
                  column_comments: dict[str, str] | None = None,
                  version: str | None = None) -> Published:
    """Write ``df`` as ``<LAYER>.<table>``, replacing the previous table whole.

    The rows land in ``<schema location>/<table>/v=<version>``; the view of that
    name then moves to this folder in one step. Row counts come
    from the write itself (an observed metric), not from a second scan.
    Columns without a given description get none.
    """
    schema = schema_name(layer, spark)
    root = ensure_schema(spark, schema).rstrip("/")
    version = version or f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    location = f"{root}/{table}/v={version}"

    comments = column_comments or {}
    fields = []
    for f in df.schema.fields:
        meta = dict(f.metadata)
        meta.pop("comment", None)
        text = comments.get(f.name)
        if text:
            meta["comment"] = text
        fields.append(T.StructField(f.name, f.dataType, f.nullable, meta))
    commented = df.select([F.col(_quote(f.name)).alias(f.name, metadata=f.metadata) for f in fields])

    obs = Observation(f"publish_{table}")
    commented.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").option("compression", "zstd").parquet(location)
    rows = int(obs.get["rows"])

    full = f"{_quote(schema)}.{_quote(table)}"
    names = ", ".join(_quote(f.name) for f in fields)
    version_rows = f"SELECT {names} FROM parquet.{_quote(location)}"
    found = spark.catalog.getTable(full).tableType if spark.catalog.tableExists(full) else None
    if found == "VIEW":
        # One catalog step for readers. Column comments come with the stored files.
        spark.sql(f"ALTER VIEW {full} AS {version_rows}")
    else:
        if found:
            # Published as a table of its own by an earlier release.
            spark.sql(f"DROP TABLE {full}")
        spark.sql(f"CREATE VIEW {full} AS {version_rows}")
    if table_comment:
        spark.sql(f"ALTER VIEW {full} SET TBLPROPERTIES ('comment' = {_sql_string(table_comment)})")
    else:
        spark.sql(f"ALTER VIEW {full} UNSET TBLPROPERTIES IF EXISTS ('comment')")
    return Published(schema, table, location, rows)


def describe_published(spark: SparkSession, schema: str, table: str, row_count: int | None = None) -> DataFrame:
    """One row per column of a published table, with its stored comments."""
    full = f"{_quote(schema)}.{_quote(table)}"
    meta = spark.sql(f"DESCRIBE TABLE EXTENDED {full}").collect()
    table_comment = None
    for row in meta:
        if row["col_name"] == "Comment":
            table_comment = row["data_type"]
    rows = spark.table(full).count() if row_count is None else row_count
    cols = []
    for i, f in enumerate(spark.table(full).schema.fields, start=1):
        cols.append((schema, table, i, f.name, f.dataType.simpleString(),
                     f.metadata.get("comment") or None, table_comment or None, rows))
    out_schema = T.StructType([
        T.StructField("schema_name", T.StringType()), T.StructField("table_name", T.StringType()),
        T.StructField("column_position", T.IntegerType()), T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()), T.StructField("column_comment", T.StringType()),
        T.StructField("table_comment", T.StringType()), T.StructField("row_count", T.LongType()),
    ])
    return spark.createDataFrame(cols, out_schema)
