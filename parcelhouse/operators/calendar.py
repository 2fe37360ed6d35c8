"""The calendar dimension: one row per date on which a delivery was
delivered, with English names, ISO weeks and Sunday-first weekdays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions import OPEN_END

DIM_DATE_COLUMNS = [
    "date_key", "full_date", "day", "day_name", "day_of_week", "day_of_year", "week_of_year",
    "month", "month_name", "quarter", "year", "is_weekend", "is_holiday", "fiscal_year",
    "fiscal_quarter", "effective_date", "expiry_date", "is_current",
]


def calendar_columns(d: Column) -> list[Column]:
    dow = F.dayofweek(d)
    return [
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEEE").alias("day_name"),
        dow.alias("day_of_week"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        dow.isin(1, 7).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
        F.year(d).alias("fiscal_year"),
        F.quarter(d).alias("fiscal_quarter"),
    ]


def delivery_dates(staged_deliveries: DataFrame) -> DataFrame:
    """Distinct delivery dates with the first extract date that showed each."""
    return (
        staged_deliveries.where(F.col("delivery_time").isNotNull())
        .groupBy(F.to_date("delivery_time").alias("_d"))
        .agg(F.min("extract_date").alias("_first"))
    )


def build_dim_date(staged_deliveries: DataFrame) -> DataFrame:
    """Calendar rows for every delivery date over all staged days."""
    dates = delivery_dates(staged_deliveries)
    return dates.select(
        *calendar_columns(F.col("_d")),
        F.col("_first").alias("effective_date"),
        F.lit(OPEN_END).alias("expiry_date"),
        F.lit(True).alias("is_current"),
    )


def dim_date_increment(staged_day: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Calendar rows for one day's unseen delivery dates."""
    rows = build_dim_date(staged_day)
    if existing is None:
        return rows
    return rows.join(existing.select("date_key"), "date_key", "left_anti").select(*DIM_DATE_COLUMNS)
