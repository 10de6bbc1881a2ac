"""Explicit schemas of the raw tables the jobs read.

Reading with a declared schema keeps jobs independent of what a writer
happened to infer, lets Spark prune columns at the scan and makes a
stream source usable (file streams require a schema).
"""

from pyspark.sql import types as T

APP_RUNS = T.StructType([
    T.StructField("aid", T.StringType()),
    T.StructField("pkgname", T.StringType()),
    T.StructField("uptime", T.LongType()),
    T.StructField("gp", T.StringType()),
    T.StructField("dt", T.StringType()),
])

APP_CATALOG = T.StructType([
    T.StructField("pkgname", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("gp", T.StringType()),
    T.StructField("released", T.DateType()),
])

ITEM_LOG = T.StructType([
    T.StructField("_col0", T.StringType()),
    T.StructField("_col1", T.StringType()),
    T.StructField("_col2", T.StringType()),
    T.StructField("_col3", T.StringType()),
    T.StructField("_col4", T.BooleanType()),
])

ITEM_ACTIONS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("day", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("counted", T.BooleanType()),
])

AD_EVENTS = T.StructType([
    T.StructField("aid", T.StringType()),
    T.StructField("pkg", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
])

INSTALL_HISTORY = T.StructType([
    T.StructField("aid", T.StringType()),
    T.StructField("pkg", T.StringType()),
    T.StructField("install_ts", T.TimestampNTZType()),
])

OFFERS = T.StructType([
    T.StructField("pkg", T.StringType()),
    T.StructField("campaign", T.StringType()),
])

LINES = T.StructType([T.StructField("line", T.StringType())])

RATINGS = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("item_id", T.IntegerType()),
    T.StructField("rating", T.DoubleType()),
])

RANKED_EDGES = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("neighbor_id", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("rn", T.IntegerType()),
])

# Schema of every raw table by its file name.
TABLES = {
    "app_runs": APP_RUNS,
    "app_catalog": APP_CATALOG,
    "item_log": ITEM_LOG,
    "ad_show": AD_EVENTS,
    "ad_click": AD_EVENTS,
    "ad_install": AD_EVENTS,
    "install_history": INSTALL_HISTORY,
    "offers": OFFERS,
    "rating_lines": LINES,
    "feature_lines": LINES,
}
