"""Column profiles of landed extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from parcelhouse.schemas import Entity


def profile_landed(raw: DataFrame, entity: Entity) -> DataFrame:
    """Rows, nulls and different values of every business column per
    ingestion date.  Equal values are combined before they are shuffled."""
    def text(field):
        # Adding zero makes -0.0 equal to 0.0.
        value = F.col(field.name) + F.lit(0.0) if isinstance(field.dataType, DoubleType) else F.col(field.name)
        return F.struct(F.lit(field.name).alias("column_name"), value.cast("string").alias("value"))

    cells = raw.select("ingestion_date", "source_system", F.inline(F.array(*[text(f) for f in entity.raw_schema.fields])))
    per_value = cells.groupBy("ingestion_date", "source_system", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("ingestion_date", "source_system", "column_name").agg(
        F.sum("n").alias("landed_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_values"),
        F.count("value").alias("distinct_values"),
    ).select(F.lit(entity.name).alias("entity"), "ingestion_date", "column_name", "source_system",
             "landed_rows", "null_values", "distinct_values")
