"""File-format jobs: ORC archive, CSV export and a day-partitioned run table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from affinis.plans.apps import app_runs, game_ranking
from affinis.sources import schemas, storage
from affinis.sources.tables import read_orc, register_table, write_csv, write_orc

RUN_COLUMNS = schemas.APP_RUNS.fieldNames()


def archive_app_runs_orc(spark: SparkSession, data_dir: str, output: str | None = None,
                         mode: str = "overwrite") -> DataFrame:
    """Write the run log to an ORC folder and read it back unchanged.

    ``mode="error"`` refuses to write into an existing folder.
    """
    path = output or storage.fresh_path(spark, "app_runs_orc")
    write_orc(app_runs(spark, data_dir), path, mode=mode)
    return read_orc(spark, path, schemas.APP_RUNS)


def export_corun_rank_csv(spark: SparkSession, data_dir: str, output: str | None = None,
                          single_file: bool = False) -> DataFrame:
    """Export the game ranking as headerless CSV (one file when asked) and read it back."""
    path = output or storage.output_path(spark, "game_app_corun_rank_csv")
    write_csv(game_ranking(spark, data_dir), path, single_file=single_file)
    return (spark.read.schema(schemas.RANKED_EDGES).option("header", "false").csv(path))


def write_run_days(runs: DataFrame, path: str) -> None:
    """Write rows under their ``dt`` partition, replacing only the days present.

    Dynamic partition overwrite stages the new files and swaps each day's
    folder at job commit, so a stopped load leaves no partial day and a
    reload of a day replaces it instead of adding to it.
    """
    (runs.select(*RUN_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(path))


def read_run_days(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.APP_RUNS).parquet(path).select(*RUN_COLUMNS)


def load_app_runs_partitions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Load every day of the run log into a dt-partitioned table.

    Loading a day again into the same ``output`` replaces that day and leaves
    the others.  Without ``output`` a new folder is written, which the
    catalog table ``app_runs_by_day`` then names.
    """
    path = output or storage.fresh_path(spark, "app_runs_by_day")
    runs = app_runs(spark, data_dir)
    write_run_days(runs, path)
    if output is None:
        register_table(spark, "app_runs_by_day", path, partition_by=["dt"], schema=schemas.APP_RUNS)
    return read_run_days(spark, path)
