"""End-to-end checks: a day-by-day replay equals the bulk build, reruns
change nothing, and every report runs over the odd tables."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from parcelhouse.operators import cleaning, marts, rollups
from parcelhouse.plans import daily, dimensions, ingest, reports, staging
from parcelhouse.plans.warehouse import Warehouse, reset_cache
from parcelhouse.schemas import ALL_ENTITIES, BY_DIMENSION, CUSTOMERS, ROUTES
from parcelhouse.sources.raw import read_raw

TABLES = sorted({e.source_table for e in ALL_ENTITIES})


@pytest.fixture(scope="module")
def few_days(spark, data_dir):
    """The sf0.001 extracts of their first three extract dates plus the
    mid-year snapshot date, copied to a fresh folder."""
    src = os.path.join(data_dir, "sf0.001")
    dates = daily.extract_dates(spark, src)
    keep = dates[:3] + [d for d in dates if d == dt.date(2025, 7, 1)]
    out = tempfile.mkdtemp(prefix="parcelhouse-few-")
    for t in TABLES:
        spark.read.parquet(f"{src}/{t}.parquet").where(F.col("extract_date").isin(keep)).write.parquet(f"{out}/{t}.parquet")
    return out, sorted(keep)


def _canon(df, drop=()):
    cols = sorted(c for c in df.columns if c not in drop)
    return sorted(tuple(str(r[c]) for c in cols) for r in df.select(*cols).collect())


def test_stopped_replay_resumes_and_equals_bulk(spark, few_days, monkeypatch):
    src, dates = few_days
    bulk = Warehouse(spark, src, root=tempfile.mkdtemp(prefix="parcelhouse-bulk-"))
    loader = daily.DailyLoad(spark, src, tempfile.mkdtemp(prefix="parcelhouse-daily-"))
    last = dates[-1]

    # A stop after the fact files are written, but before their commit.
    commit, busy = loader._commit, bulk.fact().agg(F.max("load_date")).first()[0]

    def stop(table, day, rows):
        if (table, day) == ("fact_delivery", busy):
            raise InterruptedError
        commit(table, day, rows)

    monkeypatch.setattr(loader, "_commit", stop)
    with pytest.raises(InterruptedError):
        loader.replay(dates)
    assert os.path.exists(f"{loader.root}/fact_delivery/load_date={busy}")
    seen = loader.fact()
    assert seen is None or seen.where(F.col("load_date") >= F.lit(busy)).isEmpty()
    monkeypatch.setattr(loader, "_commit", commit)
    loader.replay(dates)
    assert all(loader.is_loaded(d) for d in dates)
    for dim in BY_DIMENSION:
        assert _canon(loader.dimension(dim, last)) == _canon(bulk.dimension(dim)), dim
    fact_cols = [c for c in bulk.fact().columns]
    assert _canon(loader.fact().select(*fact_cols)) == _canon(bulk.fact())
    assert _canon(loader.latest_deliveries()) == _canon(bulk.latest())
    assert _canon(loader.increments("dim_date").drop("load_date")) == _canon(bulk.dim_date())
    removed = spark.read.parquet(f"{loader.root}/quarantine/customers")
    assert _canon(removed) == _canon(cleaning.quarantine(bulk.extract(CUSTOMERS), CUSTOMERS))
    # a rerun of the last date adds nothing and keeps the marts served so far
    served = {n: _canon(loader.mart(n)) for n in daily.MART_NAMES}
    first_files = spark.read.parquet(f"{loader.root}/marts/{daily.MART_NAMES[0]}/as_of={last}/version=0").inputFiles()
    again = {r.table_name: r.rows_written for r in loader.run(last).collect()}
    assert again.get("fact_delivery", 0) == 0
    assert all(again[t] == 0 for t in again if t.startswith("dim_"))
    assert served == {n: _canon(loader.mart(n)) for n in daily.MART_NAMES}
    assert spark.read.parquet(f"{loader.root}/marts/{daily.MART_NAMES[0]}/as_of={last}/version=0").inputFiles() == first_files
    with pytest.raises(ValueError):
        loader.run(dates[0])


def test_bootstrap_then_daily_equals_bulk(spark, few_days):
    src, dates = few_days
    bulk = Warehouse(spark, src, root=tempfile.mkdtemp(prefix="parcelhouse-bulk-"))
    loader = daily.DailyLoad(spark, src, tempfile.mkdtemp(prefix="parcelhouse-boot-"))
    loader.bootstrap(dates[-2])
    loader.run(dates[-1])
    for dim in BY_DIMENSION:
        assert _canon(loader.dimension(dim, dates[-1])) == _canon(bulk.dimension(dim)), dim
    assert _canon(loader.fact().select(*bulk.fact().columns)) == _canon(bulk.fact())
    assert _canon(loader.latest_deliveries()) == _canon(bulk.latest())


def test_ingest_rerun_replaces_only_its_day(spark, data_dir, tmp_root):
    src, root = os.path.join(data_dir, "sf0.001"), f"{tmp_root}/raw"
    first = _canon(ingest.ingest_entity(spark, src, ROUTES, raw_root=root).select("ingestion_date", "route_id", "road_type"))
    last = dt.date.fromisoformat(max(day for day, _, _ in first))
    table = spark.read.parquet(f"{src}/{ROUTES.source_table}.parquet")
    table.withColumn("road_type", F.lit("rebuilt")).write.parquet(f"{tmp_root}/{ROUTES.source_table}.parquet")
    again = ingest.ingest_entity(spark, tmp_root, ROUTES, raw_root=root, dates=[last]).select("ingestion_date", "route_id", "road_type")
    assert _canon(again) == sorted((day, "rebuilt" if day == str(last) else road, route) for day, road, route in first)
    with pytest.raises(FileNotFoundError):
        read_raw(spark, root, ROUTES, "1999-01-01")


REPORTS = [
    staging.stage_customers, staging.stage_deliveries, staging.staging_quality_report, staging.staging_quarantine,
    dimensions.dim_customer, dimensions.dim_date, dimensions.scd2_integrity_check, dimensions.scd2_change_log,
    reports.fact_delivery, reports.fact_rejects, reports.fact_delivery_latest, reports.check_fact_foreign_keys,
    reports.mart_customer_analytics, reports.mart_delivery_performance, reports.mart_resource_performance,
    reports.mart_financial_analytics, reports.executive_summary, reports.top_performers, reports.financial_summary,
    reports.resource_rank, reports.financial_growth, reports.market_share, reports.resource_utilization,
    reports.delivery_performance_periods, reports.warehouse_daily_throughput, reports.route_duration_vs_plan,
    reports.province_pair_flows, reports.payment_status_aging, reports.customer_cohort_activity,
    reports.delivery_status_updates, reports.late_arrival_report, reports.duplicate_delivery_report,
    reports.delivery_cost_check, reports.delivery_timeline_check, reports.vehicle_api_response_audit,
    reports.package_doc_audit, reports.package_measure_check, reports.vehicle_compliance_check,
    reports.driver_license_check, reports.orphan_reference_report, reports.check_required_columns,
    reports.check_unique_keys, reports.dimension_as_of, reports.customer_analytics_by_business_key,
    reports.inactive_customers,
]


def test_reports_run_on_odd_tables(spark, data_dir):
    reset_cache()
    src = os.path.join(data_dir, "odd")
    for fn in REPORTS:
        fn(spark, src).count()
    checks = dimensions.scd2_integrity_check(spark, src).where("violations > 0").count()
    assert checks == 0
    assert reports.check_fact_foreign_keys(spark, src).count() == 0
    dup = reports.check_unique_keys(spark, src).where("duplicate_keys > 0 or null_keys > 0").collect()
    assert dup == []


def test_fact_accounting_balances(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    wh = Warehouse(spark, src, root=tempfile.mkdtemp(prefix="parcelhouse-acct-"))
    staged = wh.staged("deliveries").count()
    resolved = wh.resolved()
    accepted = resolved.count() - wh.rejects().count()
    skipped = accepted - wh.fact().count()
    assert staged == wh.fact().count() + wh.rejects().count() + skipped
    assert wh.fact().select("delivery_id").distinct().count() == wh.fact().count()
    daily_rev = wh.mart_delivery().agg(F.sum("total_revenue")).first()[0]
    fact_rev = wh.fact().agg(F.sum("total_delivery_cost")).first()[0]
    assert daily_rev == fact_rev


def test_daily_load_reads_source_files(spark, few_days, tmp_root):
    src, dates = few_days
    feed = spark.read.parquet(f"{src}/customer_feed.parquet")
    feed.write.partitionBy("extract_date").csv(f"{tmp_root}/files/customer_feed", header=True, quoteAll=True, escape='"',
                                               ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    loader = daily.DailyLoad(spark, src, f"{tmp_root}/warehouse", files_dir=f"{tmp_root}/files")
    loader.run(dates[0])
    from_table = Warehouse(spark, src, root=f"{tmp_root}/bulk", until=dates[0]).dimension("customer")
    assert _canon(loader.dimension("customer", dates[0])) == _canon(from_table)


def test_a_backfill_stopped_while_it_builds_the_history_starts_over(spark, few_days, tmp_root, monkeypatch):
    src, _ = few_days
    whole = _canon(daily.backfill_daily_loads(spark, src, f"{tmp_root}/whole"))

    def stop(self):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "dim_date", stop)  # the dimensions are stored by then
        with pytest.raises(InterruptedError):
            daily.backfill_daily_loads(spark, src, f"{tmp_root}/stopped")
    assert os.path.exists(f"{tmp_root}/stopped/dim/customer")
    assert _canon(daily.backfill_daily_loads(spark, src, f"{tmp_root}/stopped")) == whole


@pytest.fixture(scope="module")
def late_customers(spark, data_dir):
    """A year of extracts moved to three dates: every third customer comes on
    the last one, after its first deliveries, and some deliveries are
    rejected on two dates."""
    src, dates = os.path.join(data_dir, "sf0.001"), [dt.date(2025, 3, d) for d in (1, 2, 3)]
    out = tempfile.mkdtemp(prefix="parcelhouse-late-")
    late = F.pmod(F.xxhash64(F.trim("customer_id")), F.lit(3)) == 0
    first, second, last = map(F.lit, dates)
    for t in TABLES:
        rows = spark.read.parquet(f"{src}/{t}.parquet").withColumn("extract_date", first)
        if t == "customer_feed":
            rows = rows.withColumn("extract_date", F.when(late, last).otherwise(first))
        if t == "deliveries":
            day = F.pmod(F.xxhash64("delivery_id"), F.lit(4))
            rows = rows.withColumn("extract_date", F.when(day == 0, first).when(day == 1, last).otherwise(second))
            again = rows.where(late & (day == 0)).withColumns({"extract_date": second, "delivery_status": F.lit("Failed")})
            rows = rows.unionByName(again)
        rows.write.parquet(f"{out}/{t}.parquet")
    return out, dates


def test_late_customers_and_merged_marts(spark, late_customers, tmp_root, monkeypatch):
    """Every date adds only its own facts to the sums behind the marts, and
    rejected deliveries are loaded once their customers are there."""
    src, dates = late_customers
    bulk = Warehouse(spark, src, root=f"{tmp_root}/bulk")
    loader = daily.DailyLoad(spark, src, f"{tmp_root}/live")
    loader.bootstrap(dates[0])
    loader.run(dates[1])
    read, facts_of = [], loader._facts
    monkeypatch.setattr(loader, "_facts", lambda without, before=None, after=None: read.append((before, after)) or facts_of(without, before, after))
    loader.run(dates[2])
    assert [after for before, after in read if before is None and after is not None] == [dates[1]] * len(rollups.rollups())
    assert_marts_equal_a_full_rebuild(loader, dates[2])
    before = {r["delivery_id"]: r for r in loader.fact().collect()}

    # What must come back, from plain dictionaries.
    keys = {dim: {r[0]: r[1] for r in bulk.dimension(dim).where("is_current").select(e.key, e.surrogate_key).collect()} for dim, e in BY_DIMENSION.items()}
    rejected = {(r["extract_date"], r["delivery_id"]) for r in bulk.rejects().collect()}
    expected: dict = {}
    for r in sorted(bulk.staged("deliveries").collect(), key=lambda r: r["extract_date"]):
        found = [keys[dim].get(r[f"{dim}_id"]) for dim in keys]
        if (r["extract_date"], r["delivery_id"]) in rejected and r["delivery_id"] not in before and r["delivery_time"] and all(found):
            expected[r["delivery_id"]] = (r["extract_date"], r["delivery_status"], *found)
    assert len(expected) > 5 and "Failed" in {e[1] for e in expected.values()}

    got = loader.reload_rejected(dates[-1]).collect()
    assert {r["delivery_id"]: (r["rejected_on"], r["delivery_status"], *(r[f"{dim}_key"] for dim in keys)) for r in got} == expected
    first = max(r["fact_delivery_id"] for r in before.values()) + 1
    assert [r["delivery_id"] for r in sorted(got, key=lambda r: r["fact_delivery_id"])] == sorted(expected)
    assert sorted(r["fact_delivery_id"] for r in got) == list(range(first, first + len(got)))

    # The marts hold them, stored facts stay, and a second run finds nothing.
    fact = loader.fact()
    assert {r["delivery_id"]: r for r in fact.collect() if r["delivery_id"] in before} == before
    assert fact.count() == len(before) + len(got)
    assert loader.mart("mart_delivery_performance").agg(F.sum("total_deliveries")).first()[0] == fact.count()
    assert_marts_equal_a_full_rebuild(loader, dates[-1])
    versions = loader._mart_versions("mart_customer_analytics", dates[-1])
    assert loader.reload_rejected(dates[-1]).isEmpty()
    assert loader._mart_versions("mart_customer_analytics", dates[-1]) == versions
    with pytest.raises(ValueError):
        loader.reload_rejected(dates[0])


def assert_marts_equal_a_full_rebuild(loader, day):
    fact, dims = loader.fact(), loader.current_dims(day)
    rebuilt = {
        "mart_customer_analytics": marts.mart_customer_analytics(fact, dims["customer"], day),
        "mart_delivery_performance": marts.mart_delivery_performance(fact, loader.increments("dim_date"), day),
        "mart_resource_performance": marts.mart_resource_performance(fact, dims["driver"], dims["vehicle"], day),
        "mart_financial_analytics": marts.mart_financial_analytics(fact, dims["customer"], dims["route"], day),
    }
    for name, expected in rebuilt.items():
        served = loader.mart(name)
        assert served.dtypes == expected.dtypes, name
        assert _canon(served) == _canon(expected), name
