"""Streams, the keyed upsert sink and the incremental refresh on made-up rows.

Each test writes its own small order-line files (made up for the test) and
checks that the streamed or incremental result equals the batch result over
the same rows, including after a stop and restart.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordermarts.sources.reader import SOURCE_SCHEMAS
from ordermarts.sources.staging import staging_from_sources
from ordermarts.plans import revenue
from ordermarts.streaming.history import OrderLineHistory
from ordermarts.streaming.incremental import IncrementalLinePricing
from ordermarts.streaming.order_rollup import order_rollup_table, order_totals, start_order_rollup_upsert
from ordermarts.streaming.ship_revenue import (daily_ship_revenue, daily_ship_revenue_table,
                                               start_daily_ship_revenue)
from ordermarts.streaming.upsert import KeyedTable
from tiny_sources import ROWS, _arrow_type

UTC = dt.timezone.utc


def _line(order, number, part, supp, price, discount, ret, ship, loaded):
    return (order, part, supp, number, Decimal("1.00"), Decimal(price), Decimal(discount), Decimal("0.01"),
            ret, "F", ship, ship, ship, "NONE", "AIR", "made-up line", loaded)


# Made-up lines in three landing batches; the third holds a very late line
# for an early ship date and a repeat of an earlier line.
BATCHES = [
    [_line(1, 1, 1, 1, "100.00", "0.10", "R", dt.date(2024, 1, 1), dt.datetime(2024, 1, 2, tzinfo=UTC)),
     _line(1, 2, 2, 2, "50.00", "0.00", "N", dt.date(2024, 1, 2), dt.datetime(2024, 1, 3, tzinfo=UTC))],
    [_line(2, 1, 1, 1, "10.00", "0.05", "N", dt.date(2024, 1, 2), dt.datetime(2024, 1, 4, tzinfo=UTC)),
     _line(1, 3, 1, 1, "30.00", "0.00", "R", dt.date(2024, 1, 3), dt.datetime(2024, 1, 5, tzinfo=UTC))],
    [_line(3, 1, 2, 2, "70.00", "0.20", "N", dt.date(2024, 1, 1), dt.datetime(2024, 3, 1, tzinfo=UTC)),
     _line(2, 1, 1, 1, "10.00", "0.05", "N", dt.date(2024, 1, 2), dt.datetime(2024, 3, 2, tzinfo=UTC))],
]


def _write_lines(path: str, rows) -> None:
    fields = SOURCE_SCHEMAS["order_lines"].fields
    schema = pa.schema([(f.name, _arrow_type(f.dataType)) for f in fields])
    cols = list(zip(*rows))
    pq.write_table(pa.table({f.name: pa.array(list(c), type=schema.field(f.name).type)
                             for f, c in zip(fields, cols)}, schema=schema), path)


@pytest.fixture()
def folder(scratch_dir):
    path = os.path.join(scratch_dir, f"stream-{uuid.uuid4().hex[:8]}")
    os.makedirs(os.path.join(path, "landing"))
    return path


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("start,read,batch", [
    (start_order_rollup_upsert, order_rollup_table, order_totals),
    (start_daily_ship_revenue, daily_ship_revenue_table, daily_ship_revenue),
])
def test_stream_equals_batch_after_restart(spark, folder, start, read, batch):
    landing = os.path.join(folder, "landing")
    target, checkpoint = os.path.join(folder, "target"), os.path.join(folder, "checkpoint")
    _write_lines(os.path.join(landing, "b0.parquet"), BATCHES[0])
    _write_lines(os.path.join(landing, "b1.parquet"), BATCHES[1])
    start(spark, landing, target, checkpoint).awaitTermination()
    _write_lines(os.path.join(landing, "b2.parquet"), BATCHES[2])
    start(spark, landing, target, checkpoint).awaitTermination()
    expected = batch(spark.read.schema(SOURCE_SCHEMAS["order_lines"]).parquet(landing))
    assert _rows(read(spark, target)) == _rows(expected.select(read(spark, target).columns))


def test_late_lines_are_counted_as_late(spark, folder):
    landing = os.path.join(folder, "landing")
    for i, b in enumerate(BATCHES):
        _write_lines(os.path.join(landing, f"b{i}.parquet"), b)
    days = {r.ship_date: r for r in daily_ship_revenue(
        spark.read.schema(SOURCE_SCHEMAS["order_lines"]).parquet(landing)).collect()}
    assert days[dt.date(2024, 1, 1)].late_line_count == 1
    assert days[dt.date(2024, 1, 2)].line_count == 3 and days[dt.date(2024, 1, 2)].late_line_count == 1


def test_upsert_replay_is_idempotent(spark, folder):
    from ordermarts.streaming.order_rollup import ORDER_TOTALS_SCHEMA
    table = KeyedTable(spark, os.path.join(folder, "t"), ["order_key"], ORDER_TOTALS_SCHEMA)
    first = spark.createDataFrame([(1, 1, 1.0, 2.0, 2.0, 0, None), (2, 1, 1.0, 3.0, 3.0, 1, None)],
                                  ORDER_TOTALS_SCHEMA)
    table.upsert(first, 0)
    change = spark.createDataFrame([(2, 2, 2.0, 5.0, 5.0, 1, None)], ORDER_TOTALS_SCHEMA)
    table.upsert(change, 1)
    table.upsert(change, 1)  # the same batch again, as after a restart
    got = {r.order_key: r.line_item_count for r in table.read().collect()}
    assert got == {1: 1, 2: 2}


def test_upsert_survives_a_stop_between_files(spark, folder):
    from ordermarts.streaming.order_rollup import ORDER_TOTALS_SCHEMA
    table = KeyedTable(spark, os.path.join(folder, "t"), ["order_key"], ORDER_TOTALS_SCHEMA)

    def totals(count, *keys):
        return spark.createDataFrame([(k, count, 1.0, 2.0, 2.0, 0, None) for k in keys], ORDER_TOTALS_SCHEMA)

    table.upsert(totals(1, 1, 2, 3, None), 0)
    table.upsert(totals(2, 2), 1)  # only this part of batch 1 landed before the stop
    assert {r.order_key: r.line_item_count for r in table.read().collect()} == {1: 1, 2: 2, 3: 1, None: 1}
    table.upsert(totals(2, 2, 3, None), 1)
    rows = table.read().collect()
    assert len(rows) == 4 and {r.order_key: r.line_item_count for r in rows} == {1: 1, 2: 2, 3: 2, None: 2}


def test_incremental_equals_full_rebuild(spark, scratch_dir, tiny):
    from ordermarts.sources.reader import load_sources
    sources = load_sources(spark, tiny)
    stg = staging_from_sources(sources)
    lines = sources["order_lines"]
    late = lines.withColumn("loaded_at", F.when(F.col("l_linenumber") == 2, F.col("loaded_at") + F.expr("INTERVAL 1 DAY"))
                            .otherwise(F.col("loaded_at")))
    table = IncrementalLinePricing(spark, os.path.join(scratch_dir, f"inc-{uuid.uuid4().hex[:8]}"))
    first_cut = int(ROWS["order_lines"][0][-1].timestamp() * 1_000_000)

    class Stop(RuntimeError):
        pass

    def stop(run_id):
        raise Stop(run_id)

    with pytest.raises(Stop):
        table.run(stg, late, upto=first_cut, before_commit=stop)
    assert table.read().count() == 0
    table.run(stg, late, upto=first_cut)
    table.run(stg, late)
    full = revenue.fact_line_pricing_analysis(stg)
    assert _rows(table.read()) == _rows(full.select(table.read().columns))


def test_incremental_run_keeps_only_what_pricing_needs(spark, scratch_dir, tiny):
    """Orders and offers that come twice price a line once for each; a line that waits does so once."""
    from ordermarts.sources.reader import load_sources
    sources = load_sources(spark, tiny)
    twice = {**sources, **{name: sources[name].unionAll(sources[name]) for name in ("order_headers", "partsupp")}}
    none = {**twice, "order_headers": twice["order_headers"].limit(0)}
    table = IncrementalLinePricing(spark, os.path.join(scratch_dir, f"inc-{uuid.uuid4().hex[:8]}"))
    waiting = spark.read.parquet(table.run(staging_from_sources(none), sources["order_lines"]).pending)
    assert waiting.columns == [*revenue.PRICED_COLUMNS, "loaded_at"]
    assert waiting.count() == sources["order_lines"].count()
    table.run(staging_from_sources(twice), sources["order_lines"])
    full = revenue.fact_line_pricing_analysis(staging_from_sources(twice))
    assert _rows(table.read()) == _rows(full.select(table.read().columns))


def test_compaction_between_batches(spark, folder):
    landing = os.path.join(folder, "landing")
    target, checkpoint = os.path.join(folder, "target"), os.path.join(folder, "checkpoint")
    for i, batch in enumerate(BATCHES * 2):
        _write_lines(os.path.join(landing, f"b{i}.parquet"), batch)
        start_order_rollup_upsert(spark, landing, target, checkpoint).awaitTermination()
        KeyedTable(spark, target, ["order_key"], order_rollup_table(spark, target).schema).compact()
    assert len(os.listdir(os.path.join(target, "snapshots"))) == 5
    expected = order_totals(spark.read.schema(SOURCE_SCHEMAS["order_lines"]).parquet(landing))
    table = order_rollup_table(spark, target)
    assert _rows(table) == _rows(expected.select(table.columns))


def _history(rows) -> list[tuple]:
    """Versions by the definition, from all rows at once."""
    out, lines = [], {}
    for row in rows:
        values = (row[1], row[2], *row[4:8], row[10])
        sightings = lines.setdefault((row[0], row[3]), {})
        sightings[row[-1]] = max(values, sightings.get(row[-1], values))
    for key, sightings in lines.items():
        versions = []
        for at, values in sorted(sightings.items()):
            if not versions or versions[-1][1] != values:
                versions.append((at.replace(tzinfo=None), values))
        ends = [at for at, _ in versions[1:]] + [None]
        out += [(*key, k, *values, at, end, end is None) for k, ((at, values), end) in enumerate(zip(versions, ends), 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("order", ["by time", "shuffled"])
def test_history_is_the_same_for_any_split_into_loads(spark, folder, order):
    """Made-up lines that change, return to old values, repeat and share load times."""
    rng, rows = random.Random(8), []
    for _ in range(200):
        at = dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(days=rng.randrange(30))
        rows.append(_line(rng.randrange(8), rng.randrange(1, 3), rng.randrange(1, 3), 1, "10.00", rng.choice(["0.00", "0.10"]), "N", dt.date(2024, 1, 1), at))
    rows.sort(key=lambda row: row[-1]) if order == "by time" else rng.shuffle(rows)
    history = OrderLineHistory(spark, os.path.join(folder, "history"))
    for i, (first, last) in enumerate([(0, 40), (40, 45), (30, 120), (120, 200), (0, 200)]):
        history.load(spark.createDataFrame(rows[first:last], SOURCE_SCHEMAS["order_lines"]))
        if i == 2:
            history.compact()
    assert _rows(history.read()) == _history(rows)
