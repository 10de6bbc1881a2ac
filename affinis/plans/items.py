"""Jobs over the positional goods-action log (columns bound by position)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinis.functions.scores import integer_text
from affinis.operators import affinity as sim
from affinis.sources import schemas, storage
from affinis.sources.records import bind_records
from affinis.sources.tables import load, read_orc, save_table, table_path, write_orc

USER, ITEM, TIME, CHANNEL, FLAG = (f"_col{i}" for i in range(5))


def positional(df: DataFrame) -> DataFrame:
    """Bind an exported log's columns by position, whatever their stored names."""
    return df.toDF(*schemas.ITEM_LOG.fieldNames())


def item_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return positional(load(spark, data_dir, "item_log"))


def action_log(log: DataFrame) -> DataFrame:
    """Flagged rows as ``user_id, item_id, t`` with ``t`` an integer day or null."""
    return sim.filter_flagged(log, FLAG).select(
        F.col(USER).alias("user_id"), F.col(ITEM).alias("item_id"),
        integer_text(TIME).alias("t"))


def item_coaction_rank(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Co-action affinity of goods, ranked within the second item, stored as ORC.

    Baskets have no activity bounds, so they are expanded by the blocked
    self-join; popularity counts every row of the log, any flag or user.
    """
    log = item_log(spark, data_dir)
    pop_log = log.select(F.col(ITEM).alias("item_id"))
    ranked = sim.cooccurrence_rank(action_log(log), by="target", above=None, below=None,
                                   cap=None, popularity_log=pop_log)
    path = output or storage.output_path(spark, "item_coaction_rank")
    write_orc(ranked, path, mode="overwrite")
    return read_orc(spark, path, schemas.RANKED_EDGES)


def item_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged rows the co-action job leaves out of baskets, with the first reason."""
    log = item_log(spark, data_dir)
    t = integer_text(TIME)
    reason = (F.when(F.col(USER).isNull(), "no_user").when(F.col(ITEM).isNull(), "no_item")
              .when(F.col(TIME).isNull(), "no_time").when(t.isNull(), "bad_time"))
    return (sim.filter_flagged(log, FLAG)
            .select(USER, ITEM, TIME, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def item_action_records(spark: SparkSession, data_dir: str, output: str | None = None,
                        quarantine: str | None = None) -> DataFrame:
    """The action log as typed records, stored as a table; rows that don't fit are stored aside.

    The log is read with its own schema, so a missing or retyped column fails the job.
    """
    log = spark.read.parquet(table_path(data_dir, "item_log"))
    records, unfit = bind_records(log, schemas.ITEM_ACTIONS, (USER, ITEM, TIME, CHANNEL, FLAG))
    save_table(unfit, "item_action_quarantine", quarantine or storage.output_path(spark, "item_action_quarantine"))
    return save_table(records, "item_action_records", output or storage.output_path(spark, "item_action_records"))
