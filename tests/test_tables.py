import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from affinis.functions import vectors as V
from affinis.operators import summaries
from affinis.sources import features, tables
from affinis.plans import files


def test_libsvm_lines_parse_zero_based(spark):
    lines = spark.createDataFrame([("1 1:2.0 3:8.0",), ("0 2:1.5  ",), ("# comment",), ("   ",)], "line string")
    rows = features.parse_libsvm_lines(lines, 3).collect()
    assert [(r.label, r.indices, r.values) for r in rows] == [(1.0, [0, 2], [2.0, 8.0]), (0.0, [1], [1.5])]
    dense = features.parse_libsvm_lines(lines, 3).select(
        "label", V.to_dense("size", "indices", "values").alias("f"),
        V.sparse_element("indices", "values", 0).alias("e0")).collect()
    assert [(r.f, r.e0) for r in dense] == [([2.0, 0.0, 8.0], 2.0), ([0.0, 1.5, 0.0], 0.0)]


@pytest.mark.parametrize("bad", ["1 3:1.0 2:1.0", "1 4:1.0", "1 0:1.0"])
def test_libsvm_rejects_unordered_or_out_of_range(spark, bad):
    lines = spark.createDataFrame([(bad,)], "line string")
    with pytest.raises(PySparkException):
        features.parse_libsvm_lines(lines, 3).collect()


def test_spark_libsvm_reader_round_trip(spark, scratch):
    path = os.path.join(scratch, "svm")
    os.makedirs(path)
    with open(os.path.join(path, "part.txt"), "w") as fh:
        fh.write("1 1:2.0 3:8.0\n0 2:1.5\n")
    rows = features.read_libsvm(spark, path, 3).collect()
    assert [(r.label, r.features.toArray().tolist()) for r in rows] == [(1.0, [2.0, 0.0, 8.0]), (0.0, [0.0, 1.5, 0.0])]


def test_delimited_inference_and_conform(spark, scratch):
    path = os.path.join(scratch, "harbours")
    os.makedirs(path)
    with open(os.path.join(path, "data.csv"), "w") as fh:
        fh.write("Lund\t7\t3100\nArvik\t12\t95\n")
    df = tables.read_delimited(spark, path, "\t")
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string", "int", "int"]
    named = tables.project(df, {"harbour": "_c0", "berths": "_c1", "ships": "_c2"})
    typed = tables.conform(named, spark.createDataFrame([], "harbour string, berths int, ships bigint").schema)
    assert typed.schema.simpleString() == "struct<harbour:string,berths:int,ships:bigint>"
    assert sorted(map(tuple, typed.collect())) == [("Arvik", 12, 95), ("Lund", 7, 3100)]


def test_number_range_summary(spark):
    stats = summaries.describe_column(tables.number_range(spark, 5, 100, 5), "id").first()
    assert (stats["count"], stats["mean"], round(stats["stddev"], 6), stats["min"], stats["max"]) == (19, 50.0, 28.136572, 5, 95)


def test_orc_round_trip_and_error_mode(spark, scratch):
    # Made-up rows with a null, a repeat, a long name and non-ASCII text.
    rows = [("a", "x" * 300, 1, "game_é", "2024-03-01"), ("a", "x" * 300, 1, "game_é", "2024-03-01"),
            (None, "p", None, None, "2024-03-02")]
    df = spark.createDataFrame(rows, "aid string, pkgname string, uptime bigint, gp string, dt string")
    path = os.path.join(scratch, "orc")
    tables.write_orc(df, path)
    assert sorted(map(tuple, tables.read_orc(spark, path).collect()), key=repr) == sorted(rows, key=repr)
    with pytest.raises(PySparkException):
        tables.write_orc(df, path, mode="error")


def test_single_file_csv(spark, scratch):
    df = spark.range(100).repartition(4).select(F.col("id"), (F.col("id") / 3).alias("v"))
    path = os.path.join(scratch, "csv")
    tables.write_csv(df, path, single_file=True)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    back = spark.read.schema("id long, v double").csv(path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_day_partitions_reload_replaces_day(spark, scratch):
    rows = [("a", "p", 1, "g", "2024-03-01"), ("b", "q", 2, "g", "2024-03-02"),
            ("b", "q", 2, "g", "2024-03-02")]
    df = spark.createDataFrame(rows, "aid string, pkgname string, uptime bigint, gp string, dt string")
    path = os.path.join(scratch, "days")
    files.write_run_days(df, path)
    files.write_run_days(df.where("dt = '2024-03-02'"), path)
    files.write_run_days(df.where("dt = '2024-03-02'"), path)
    assert sorted(map(tuple, files.read_run_days(spark, path).collect())) == sorted(rows)


def test_saved_table_is_replaced_on_rerun(spark, scratch):
    path = os.path.join(scratch, "tbl")
    tables.save_table(spark.range(3), "affinis_test_table", path)
    back = tables.save_table(spark.range(5), "affinis_test_table", path)
    assert back.count() == 5


def test_saved_partitioned_table_keeps_types(spark, scratch):
    df = spark.createDataFrame([("2024-03-01", 1), ("2024-03-02", 2)], "dt string, n int")
    back = tables.save_table(df, "affinis_test_days", os.path.join(scratch, "days_tbl"), partition_by=["dt"])
    assert dict((f.name, f.dataType.simpleString()) for f in back.schema.fields) == {"n": "int", "dt": "string"}
    assert sorted(tuple(r) for r in back.select("dt", "n").collect()) == [("2024-03-01", 1), ("2024-03-02", 2)]


def test_delimited_text_keeps_the_fields_of_the_longest_line(spark, scratch):
    path = os.path.join(scratch, "lines")
    tables.write_text_lines(spark.createDataFrame([("1,2",), ("1,2,3.5",), ("4,5,6.5,x",)], "value string"), path)
    df = tables.read_delimited(spark, path, sep=",")
    assert [t for _, t in df.dtypes] == ["int", "int", "double", "string"]
    assert sorted(map(tuple, df.collect()), key=str) == [(1, 2, 3.5, None), (1, 2, None, None), (4, 5, 6.5, "x")]


def test_csv_keeps_outer_spaces(spark, scratch):
    path = os.path.join(scratch, "spaces")
    tables.write_csv(spark.createDataFrame([("a ", " b")], "x string, y string"), path)
    assert tuple(spark.read.csv(path).first()) == ("a ", " b")


def test_stored_rows_stay_when_the_table_is_written_elsewhere(spark, scratch):
    first = tables.save_table(spark.range(3), "affinis_test_moved", os.path.join(scratch, "first"))
    second = tables.save_table(spark.range(7), "affinis_test_moved", os.path.join(scratch, "second"))
    assert (first.count(), second.count(), spark.table("affinis_test_moved").count()) == (3, 7, 7)
