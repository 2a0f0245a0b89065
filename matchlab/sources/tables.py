"""Reading the delivered tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("competitions", "season_files", "match_rows", "model_runs", "scored_matches")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    Only the columns a job selects are read: Catalyst prunes the parquet scan
    and pushes filters into it.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
