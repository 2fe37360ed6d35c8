"""Reconciles the marts' revenue with the delivery fact's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: View of a mart, the dimension its members come from, and the label it groups them by.
REVENUE_VIEWS = (
    ("DAILY", None, None),
    ("CUSTOMER", "customer", None),
    ("DRIVER", "driver", None),
    ("VEHICLE", "vehicle", None),
    ("PROVINCE", "customer", "province"),
    ("CUSTOMER_TYPE", "customer", "customer_type"),
    ("REGION", "route", "region"),
)


def _money(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(18,2)")


def revenue_reconciliation(fact: DataFrame, dims: dict[str, DataFrame], daily: DataFrame, customers: DataFrame,
                           resources: DataFrame, financial: DataFrame) -> DataFrame:
    """One row per view: the fact's revenue, the mart's, and why they differ.

    Marts list current members only, so revenue of superseded versions is
    missing from them, and so is revenue of members without a label.  What
    remains ``unexplained`` is an error.  Facts are summed per member before
    they meet a dimension.
    """
    missing = None
    for dimension in dict.fromkeys(d for _, d, _ in REVENUE_VIEWS if d):
        key, current = f"{dimension}_key", F.col("is_current")
        views = [(view, label) for view, d, label in REVENUE_VIEWS if d == dimension]
        members = dims[dimension].select(key, "is_current", *[label for _, label in views if label])
        revenue = fact.groupBy(key).agg(F.sum("total_delivery_cost").alias("revenue")).join(members, key)
        rows = revenue.select("revenue", "is_current", F.inline(F.array(*[
            F.struct(F.lit(view).alias("view"), (F.col(label).isNull() if label else F.lit(False)).alias("unlabelled"))
            for view, label in views
        ]))).groupBy("view").agg(
            _money(F.when(~current, F.col("revenue"))).alias("superseded_revenue"),
            _money(F.when(current & F.col("unlabelled"), F.col("revenue"))).alias("unlabelled_revenue"),
        )
        missing = rows if missing is None else missing.unionByName(rows)
    published = (
        daily.select(F.lit("DAILY").alias("view"), F.col("total_revenue").alias("revenue"))
        .unionByName(customers.select(F.lit("CUSTOMER").alias("view"), F.col("total_spent").alias("revenue")))
        .unionByName(resources.select(F.col("resource_type").alias("view"), F.col("total_revenue").alias("revenue")))
        .unionByName(financial.select(F.col("analysis_dimension").alias("view"), F.col("total_revenue").alias("revenue")))
        .groupBy("view").agg(_money(F.col("revenue")).alias("mart_revenue"))
    )
    views = fact.agg(_money(F.col("total_delivery_cost")).alias("fact_revenue")).select(
        F.explode(F.array(*[F.lit(view) for view, _, _ in REVENUE_VIEWS])).alias("view"), "fact_revenue"
    )
    parts = ["mart_revenue", "superseded_revenue", "unlabelled_revenue"]
    out = views.join(published, "view", "left").join(missing, "view", "left").select(
        "view", "fact_revenue", *[F.coalesce(F.col(c), F.lit(0)).cast("decimal(18,2)").alias(c) for c in parts]
    )
    explained = F.col("mart_revenue") + F.col("superseded_revenue") + F.col("unlabelled_revenue")
    return out.select("*", (F.col("fact_revenue") - explained).cast("decimal(18,2)").alias("unexplained"))
