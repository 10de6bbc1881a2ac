"""SQL over the tables of a folder by their names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from affinis.sources.tables import query_tables

CATEGORY_CHART = """
WITH reach AS (
    SELECT pkgname, count(DISTINCT aid) AS devices FROM app_runs WHERE aid IS NOT NULL GROUP BY pkgname
), chart AS (
    SELECT gp, row_number() OVER (PARTITION BY gp ORDER BY devices DESC, pkgname) AS rn, pkgname, devices
    FROM app_catalog JOIN reach USING (pkgname)
)
SELECT gp, rn, pkgname, devices FROM chart WHERE rn <= 10
"""


def sql_category_chart(spark: SparkSession, data_dir: str, statement: str = CATEGORY_CHART) -> DataFrame:
    """Each catalog category's ten apps that ran on the most devices, or the answer to another statement."""
    return query_tables(spark, data_dir, statement)
