"""Left joins of many rows with several large tables, moving the many rows once.

A chain of ordinary joins shuffles the rows once per table, each time with all
columns found so far. Here every row gets a place, decided by one of its keys, and is
shuffled there once while narrow. Each table then sends every place the entries that
its rows ask for, each entry once however many rows share it. So neither a table's
size nor a key that many rows share makes the rows move again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PLACE = "_place"


def with_lookups(rows: DataFrame, by: str, tables: dict[str, DataFrame], stored: DataFrame) -> DataFrame:
    """``rows`` left-joined with each of ``tables`` on the column that the table is named by.

    ``by`` is the key that decides a row's place; its own table is sent there directly, so
    it should be the one with most to add, and no value of it should have a large share of
    the rows. Rows without ``by`` are spread by their other keys. ``stored`` holds
    at least the key combinations of ``rows`` and is read for them once per table: give
    the stored table that ``rows`` come from, not the result of joins.
    """
    places = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = [key for key in tables if key != by]

    def place(*keys: str):
        return F.pmod(F.hash(*keys), F.lit(places))

    def placed(df: DataFrame) -> DataFrame:
        spread = F.when(F.col(by).isNull(), place(*others)).otherwise(place(by)) if others else place(by)
        return df.withColumn(_PLACE, spread)

    out = placed(rows).repartitionById(places, F.col(_PLACE))
    for key, table in tables.items():
        if key == by:
            found = table.where(F.col(by).isNotNull()).withColumn(_PLACE, place(by))
        else:
            asked = placed(stored).select(_PLACE, key).where(F.col(key).isNotNull()).distinct()
            found = asked.join(table, key)
        out = out.join(found.repartitionById(places, F.col(_PLACE)), [_PLACE, key], "left")
    return out.drop(_PLACE)
