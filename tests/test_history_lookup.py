"""Keys of a whole history of deliveries, looked up without moving wide rows."""

import datetime as dt

from helpers import d, raw_rows

from parcelhouse.functions import unpack_id
from parcelhouse.operators import cleaning, facts
from parcelhouse.schemas import DELIVERIES, FACT_REFERENCES

DAYS = [d("2025-01-01") + dt.timedelta(days=n) for n in range(3)]
END = d("9999-12-31")


def _dims(spark, packages):
    schema = "{0}_id string, {0}_key long, effective_date date, expiry_date date"
    dims = {dim: spark.createDataFrame([("x", 7, DAYS[0], END)], schema.format(dim)) for dim, _ in FACT_REFERENCES}
    return dims | {"package": spark.createDataFrame(packages, schema.format("package"))}


def _deliveries(spark, rows):
    """Made-up deliveries: ID, extract date, package and driver."""
    return facts.staged_delivery_view(cleaning.stage(raw_rows(spark, DELIVERIES, [
        {**{key: "x" for _, key in FACT_REFERENCES}, "delivery_id": i, "extract_date": DAYS[n] if n is not None else None,
         "package_id": package, "driver_id": driver, "delivery_time": "2025-01-02 10:00:00", "distance_km": float(n or 0)}
        for i, n, package, driver in rows]), DELIVERIES))


def test_marked_history_gives_the_same_fact_and_latest_states(spark, monkeypatch):
    monkeypatch.setattr(facts, "FEW_ROWS", 0)
    rows = [("a", 0, "late", "x"), ("a", 1, "late", "x"), ("a", 2, "late", "x"), ("b", 0, "p1", "x"), ("b", 2, "p1", "none"),
            ("c", 1, "none", "x"), ("d", None, "p1", "x"), ("e", 2, None, None)]
    rows += [(f"f{n}", n % 3, f"p{n}", "x") for n in range(12)]
    staged = _deliveries(spark, rows)
    dims = _dims(spark, [("late", 99, DAYS[1], END), *[(f"p{n}", n, DAYS[0], END) for n in range(12)]])
    assert "package" not in facts.small_dimensions(dims, len(rows))  # small ones are hidden while packages are looked up
    plain, packed = facts.resolve_keys(staged, dims), facts.resolve_history(staged, dims)
    marked = facts.unpack_history(packed)
    assert marked.count() == len(rows)
    for of in (facts.loaded_rows, facts.build_latest, facts.rejected_rows):
        assert of(marked).columns == of(plain).columns
        assert sorted(map(str, of(marked).collect())) == sorted(map(str, of(plain).collect()))
    marks = {(r.delivery_id, r.first_loaded, r.last_loaded) for r in marked.collect() if r.delivery_id in "abc"}
    assert marks == {("a", DAYS[1], DAYS[2]), ("b", DAYS[0], DAYS[0]), ("c", None, None)}
    assert {r.driver_id for r in packed.where(facts.all_resolved(packed)).select(unpack_id(packed.driver_id).alias("driver_id")).collect()} == {None}


def test_a_small_day_does_not_shuffle_stored_tables(spark, tmp_root):
    _dims(spark, [(f"p{n}", n, DAYS[0], END) for n in range(2000)])["package"].write.parquet(f"{tmp_root}/package")
    dims = _dims(spark, []) | {"package": spark.read.parquet(f"{tmp_root}/package")}
    staged = _deliveries(spark, [("a", 1, "p5", "x"), ("b", 1, "p6", "x"), ("c", 1, "none", "x")])
    resolved = facts.resolve_keys(staged, dims)
    assert sorted((r.delivery_id, r.package_key) for r in resolved.collect()) == [("a", 5), ("b", 6), ("c", None)]
    stored = spark.createDataFrame([("a",), ("z",)], "delivery_id string")
    new = facts.not_stored(resolved, stored)
    assert {r.delivery_id for r in new.collect()} == {"b", "c"}
    assert "SortMergeJoin" not in new._jdf.queryExecution().executedPlan().toString()
