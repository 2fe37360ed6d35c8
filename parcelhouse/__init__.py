"""parcelhouse: a Spark-native warehouse for parcel delivery data.

Raw extracts (CSV, JSON documents, database tables) are landed as
date-partitioned Parquet, cleaned per extract date, merged into Type 2
slowly changing dimensions and an insert-only delivery fact, and summarised
into customer, daily-operations, resource and financial marts.  Every step is
a DataFrame transformation; storage is Parquet under a root path the caller
chooses.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
