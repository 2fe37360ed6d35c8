"""Increments merged into few files, and extracts loaded in the layout they
came in, and snapshots that share their unchanged parts."""

import datetime as dt
import os
from functools import reduce

import pytest
from helpers import d, raw_rows
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.operators import cleaning, scd2
from parcelhouse.plans import daily
from parcelhouse.schemas import CUSTOMERS, ROUTES
from parcelhouse.sources import layouts, parted
from parcelhouse.sources.parted import PartedTable
from parcelhouse.sources.raw import read_raw

DAYS = [d("2025-01-30"), d("2025-01-31"), d("2025-02-01"), d("2025-02-02")]


def _rows(df):
    return sorted((r.delivery_id, r.load_date, r.year, r.month) for r in df.collect())


def test_readers_see_the_same_facts_while_increments_are_merged(spark, tmp_root, monkeypatch):
    loader = daily.DailyLoad(spark, "unused", tmp_root)

    def store(day, count, committed=True):
        rows = [(f"{day}-{n}", day, day.year, 1 + n % 2) for n in range(count)]
        spark.createDataFrame(rows, "delivery_id string, load_date date, year int, month int").write.mode("append").partitionBy(
            "load_date", "year", "month").parquet(f"{tmp_root}/fact_delivery")
        for table in ("fact_delivery", "load") if committed else ():
            loader._commit(table, day, count)
        return rows

    expected = sorted(store(DAYS[0], 3) + store(DAYS[1], 4) + store(DAYS[2], 2))
    store(DAYS[3], 5, committed=False)
    assert _rows(loader.increments("fact_delivery")) == expected

    def stop(rows, path, partition_by=()):  # files are there, but the write never completed
        rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(daily, "write_table", stop)
        with pytest.raises(InterruptedError):
            loader.merge_increments(DAYS[1])
    assert _rows(loader.increments("fact_delivery")) == expected
    loader.merge_increments(DAYS[1])
    assert _rows(loader.increments("fact_delivery")) == expected
    sources = loader.increments("fact_delivery").select("load_date", F.input_file_name().contains("/merged/")).distinct()
    assert sorted(map(tuple, sources.collect())) == [(DAYS[0], True), (DAYS[1], True), (DAYS[2], False)]
    assert sorted(os.listdir(f"{tmp_root}/merged/fact_delivery/upto={DAYS[1]}/year=2025"))[-2:] == ["month=1", "month=2"]

    loader.merge_increments(DAYS[2])  # takes only what came since
    later = spark.read.parquet(f"{tmp_root}/merged/fact_delivery/upto={DAYS[2]}")
    assert {r.load_date for r in later.collect()} == {DAYS[2]}
    assert _rows(loader.increments("fact_delivery")) == expected
    assert _rows(loader.increments("fact_delivery", before=DAYS[1])) == [r for r in expected if r[1] < DAYS[1]]
    with pytest.raises(ValueError):
        loader.merge_increments(DAYS[3])


def test_each_date_is_loaded_in_its_own_layout(spark, tmp_root):
    path = f"{tmp_root}/received/{ROUTES.source_table}"
    first = spark.createDataFrame([("R1", "Huế", "12.5", "x")], "ROUTE_ID string, origin_province string, distance_km string, unknown string")
    second = spark.createDataFrame([("R1", 45)], "route_id string, average_time_min int")
    for day, extract in zip(DAYS, (first, second)):
        layouts.store_as_received(extract.withColumn("extract_date", F.lit(day)), ROUTES, path)
    loader = daily.DailyLoad(spark, "unused", f"{tmp_root}/live", received_dir=f"{tmp_root}/received")
    stamp = None
    assert [loader._ingest(ROUTES, day, stamp) for day in DAYS[:3]] == [1, 1, None]
    one, two = [read_raw(spark, f"{tmp_root}/live/raw/{ROUTES.name}", ROUTES, day).first() for day in DAYS[:2]]
    assert (one.route_id, one.origin_province, one.average_time_min) == ("R1", "Huế", ROUTES.defaults.get("average_time_min"))
    assert (two.route_id, two.origin_province, int(two.average_time_min)) == ("R1", ROUTES.defaults.get("origin_province"), 45)


def test_a_date_rewrites_only_the_buckets_of_changed_keys(spark, tmp_root):
    def extract(day, names):
        return [{"customer_id": c, "customer_name": n, "extract_date": day} for c, n in names.items()]

    first = {f"C{n:03}": f"Name {n}" for n in range(60)}
    second = first | {"C007": "Renamed"}
    third = second | {"C008": "Renamed", "C100": "New"}
    extracts = dict(zip(DAYS, (first, second, second, third)))
    staged = {day: cleaning.stage(raw_rows(spark, CUSTOMERS, extract(day, names)), CUSTOMERS) for day, names in extracts.items()}
    loader = daily.DailyLoad(spark, "unused", tmp_root, buckets=8)
    opened = [loader._dimension("customer", CUSTOMERS, staged[day], day, None) for day in DAYS]
    assert opened == [60, 1, 0, 2]

    def files(day):
        return set(loader.dimension("customer", day).inputFiles())

    assert len(files(DAYS[0])) == 8
    assert len(files(DAYS[0]) - files(DAYS[1])) == 1  # the bucket of the renamed customer
    assert files(DAYS[1]) == files(DAYS[2])
    for upto in DAYS:  # every date's snapshot can still be read
        rows = reduce(DataFrame.unionByName, [staged[day] for day in DAYS if day <= upto])
        expected = scd2.build_history(rows, CUSTOMERS)
        assert sorted(map(str, loader.dimension("customer", upto).select(expected.columns).collect())) == sorted(map(str, expected.collect()))

    again = daily.DailyLoad(spark, "unused", tmp_root, buckets=3)  # the stored number of buckets stays
    later = DAYS[3] + dt.timedelta(days=1)
    assert again._dimension("customer", CUSTOMERS, staged[DAYS[3]].withColumn("extract_date", F.lit(later)), later, None) == 0
    assert set(again.dimension("customer", later).inputFiles()) == files(DAYS[3])


def test_a_stopped_snapshot_stays_invisible_and_is_written_again(spark, tmp_root, monkeypatch):
    table = PartedTable(spark, tmp_root)

    def rows(**parts):
        return spark.createDataFrame([(v, p) for p, v in parts.items()], "value int, part string")

    def values(day):
        return sorted(r.value for r in table.read(table.parts(day)).collect())

    table.write(DAYS[0], rows(a=1, b=2), None)
    write = parted.write_table

    def stop(*args):
        write(*args)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(parted, "write_table", stop)
        with pytest.raises(InterruptedError):
            table.write(DAYS[1], rows(a=3, c=4), table.parts(before=DAYS[1]))
    assert table.dates() == [DAYS[0]] and values(DAYS[1]) == [1, 2]
    table.write(DAYS[1], rows(b=5), table.parts(before=DAYS[1]))
    assert (values(DAYS[0]), values(DAYS[1])) == ([1, 2], [1, 5])
    assert table.parts(DAYS[0] - dt.timedelta(days=1)) is None
