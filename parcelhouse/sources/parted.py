"""Tables whose daily snapshots share the parts that did not change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from parcelhouse.sources.storage import is_complete, list_children, write_table

PART = "part"


class PartedTable:
    """Snapshots of one table, one per date, below ``root``.

    Every row belongs to a named part.  A date writes only the parts it
    changed, to ``as_of=<date>/part=<name>``, and then the list of all parts of
    its snapshot with their dates to ``_snapshots/as_of=<date>``.  Later dates
    never touch these folders, so a reader keeps the snapshot it opened, and a
    date whose write was stopped stays invisible and can be written again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def dates(self) -> list[dt.date]:
        """Dates with a complete snapshot, ascending."""
        folder = f"{self.root}/_snapshots"
        names = [n for n in list_children(self.spark, folder) if is_complete(self.spark, f"{folder}/{n}")]
        return sorted(dt.date.fromisoformat(n.split("=", 1)[1]) for n in names)

    def parts(self, upto: dt.date | None = None, before: dt.date | None = None) -> dict[str, dt.date] | None:
        """Parts of the newest snapshot in these bounds and the dates that wrote
        them; None if there is no snapshot."""
        dates = [d for d in self.dates() if (upto is None or d <= upto) and (before is None or d < before)]
        if not dates:
            return None
        listed = self.spark.read.schema("name string, written date").parquet(f"{self.root}/_snapshots/as_of={dates[-1]}")
        return {r["name"]: r["written"] for r in listed.collect()}

    def read(self, parts: dict[str, dt.date]) -> DataFrame | None:
        """The rows of some parts; None if there are none."""
        if not parts:
            return None
        return self.spark.read.parquet(*[f"{self.root}/as_of={day}/{PART}={name}" for name, day in sorted(parts.items())])

    def write(self, day: dt.date, rows: DataFrame | None, earlier: dict[str, dt.date] | None,
              clustered: bool = False) -> dict[str, dt.date]:
        """Finish the snapshot of ``day``: the parts in ``rows``, which name
        theirs in the column ``part``, and those of the ``earlier`` snapshot that
        they don't replace.  Returns the parts written.  ``clustered`` rows stay
        in their tasks, which is right for whole tables: a part then has a file
        from each task, and each task has many rows of it."""
        written = {}
        if rows is not None:
            folder = f"{self.root}/as_of={day}"
            write_table(rows, folder, (PART,), clustered)
            names = [n.split("=", 1)[1] for n in list_children(self.spark, folder) if n.startswith(f"{PART}=")]
            written = dict.fromkeys(names, day)
        listed = list(((earlier or {}) | written).items())
        self.spark.createDataFrame(listed, "name string, written date").coalesce(1).write.mode("overwrite").parquet(
            f"{self.root}/_snapshots/as_of={day}")
        return written
