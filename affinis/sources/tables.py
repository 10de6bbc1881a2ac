"""Readers and writers of the raw tables and of job outputs.

Everything here is a thin, explicit use of ``DataFrameReader`` /
``DataFrameWriter`` so that scans keep column pruning and filter pushdown,
and writes keep Spark's commit protocol (a failed or stopped job leaves no
committed partial output; a rerun in overwrite mode replaces it).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinis.sources import schemas


NUMBER_TYPES = ("int", "bigint", "double")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_names(spark: SparkSession, data_dir: str) -> list[str]:
    """The tables of ``data_dir``, which may lie in any file system that Spark reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(data_dir)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    names = [f.getPath().getName() for f in found]
    return sorted(n.removesuffix(".parquet") for n in names if n.endswith(".parquet"))


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``data_dir`` with its declared schema."""
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_orc(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan ORC; positional files keep their ``_colN`` names."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.orc(path)


def write_orc(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ORC; ``mode="error"`` fails when the folder already exists."""
    df.write.mode(mode).orc(path)


def read_delimited(spark: SparkSession, path: str, sep: str = "\t",
                   schema: T.StructType | None = None) -> DataFrame:
    """Scan headerless delimited text, inferring columns and their types unless given.

    There are as many columns as the longest line has fields, and shorter lines
    are filled with nulls.  A column gets the first of the types int, bigint and
    double that holds all its values, and is text otherwise.
    """
    reader = spark.read.option("sep", sep).option("header", "false")
    if schema is not None:
        return reader.schema(schema).csv(path)
    fields = F.size(F.split("value", F.lit(re.escape(sep)), -1))
    width = spark.read.text(path).agg(F.max(fields)).first()[0] or 1
    names = [f"_c{i}" for i in range(width)]
    texts = reader.schema(", ".join(f"{c} string" for c in names)).csv(path)
    fits = texts.agg(*[
        F.coalesce(F.every(F.col(c).isNull() | F.col(c).try_cast(kind).isNotNull()), F.lit(True)).alias(f"{c} {kind}")
        for c in names for kind in NUMBER_TYPES]).first()
    found = {c: next((k for k in NUMBER_TYPES if fits[f"{c} {k}"]), "string") for c in names}
    return texts.select([F.col(c).cast(found[c]).alias(c) for c in names])


def write_csv(df: DataFrame, path: str, single_file: bool = False,
              mode: str = "overwrite", sep: str = ",") -> None:
    """Write headerless CSV, values with their outer spaces; funnel to one file only when asked."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).option("header", "false").option("sep", sep).option(
        "ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)


def write_text_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a one-column string table as plain text lines."""
    df.write.mode(mode).text(path)


def number_range(spark: SparkSession, start: int = 5, end: int = 100, step: int = 5,
                 num_partitions: int | None = None) -> DataFrame:
    """The half-open sequence ``start, start + step, ... < end`` as column ``id``."""
    return spark.range(start, end, step, num_partitions)


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register ``tables`` as temporary views and run ``query`` over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def query_tables(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """The result of any SQL statement over the tables of ``data_dir``.

    The names belong to a session of their own with the settings of ``spark``, so
    they neither hide its views nor reach a statement about another folder.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    for name in table_names(spark, data_dir):
        load(session, data_dir, name).createOrReplaceTempView(name)
    return session.sql(statement)


def save_table(df: DataFrame, name: str, path: str, fmt: str = "parquet",
               partition_by: Iterable[str] | None = None) -> DataFrame:
    """Store ``df`` as the catalog table ``name`` backed by files at ``path``.

    The files are written first, and then the table is pointed at them, so
    readers of the table never meet a half-written one.  Returns the rows of
    ``path``, which a later run changes only if it is given the same path.
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    schema = None
    if partition_by:
        parts = list(partition_by)
        fields = [f for f in df.schema.fields if f.name not in parts]
        fields += [df.schema[c] for c in parts]
        schema = T.StructType(fields)
    register_table(spark, name, path, fmt, partition_by, schema)
    return spark.read.schema(schema or df.schema).format(fmt).load(path)


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   partition_by: Iterable[str] | None = None,
                   schema: T.StructType | None = None) -> DataFrame:
    """Make the files at ``path`` the catalog table ``name``, in place of what it named before.

    With ``schema`` the table keeps the declared column types, partition
    columns (which must come last) included, instead of types inferred from
    folder names; partitions present on storage are then discovered.
    """
    parts = list(partition_by or [])
    # The table is external: dropping it leaves the earlier run's files to its readers.
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    if schema is not None:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        by = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in parts)})" if parts else ""
        spark.sql(f"CREATE TABLE `{name}` ({cols}) USING {fmt}{by} LOCATION '{path}'")
    else:
        spark.catalog.createTable(name, path=path, source=fmt)
    if parts:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def project(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename: ``mapping`` is new name -> existing column."""
    return df.select([df[src].alias(dst) for dst, src in mapping.items()])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind columns to a record type by name, widening types where allowed."""
    return df.to(schema)
