"""Declared schemas of the raw input tables, and readers that infer nothing.

Each table is stored as Parquet under ``<data_dir>/<name>.parquet`` (a file or a
partitioned folder). Reading with a declared schema keeps types stable across
files and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAGEVIEW_REQUESTS = T.StructType([
    T.StructField("dt", T.TimestampNTZType()),
    T.StructField("referer", T.StringType()),
    T.StructField("normalized_host_project", T.StringType()),
    T.StructField("normalized_host_project_class", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("access_method", T.StringType()),
    T.StructField("is_pageview", T.BooleanType()),
    T.StructField("namespace_id", T.IntegerType()),
    T.StructField("agent_type", T.StringType()),
    T.StructField("referer_class", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])

PAGEVIEW_HOURLY = T.StructType([
    T.StructField("project", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("access_method", T.StringType()),
    T.StructField("agent_type", T.StringType()),
    T.StructField("namespace_id", T.IntegerType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
])

PAGE_INFO_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

REVISIONS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("revid", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("sha1", T.StringType()),
])

RESTRICTION_DUMP_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("dump_date", T.DateType()),
    T.StructField("line", T.StringType()),
])

RESTRICTION_CHANGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("meta_dt", T.StringType()),
    T.StructField("meta_id", T.StringType()),
    T.StructField("page_restrictions", T.StringType()),
    T.StructField("database", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])

LISTED_PAGES = T.StructType([
    T.StructField("pageid", T.LongType()),
    T.StructField("first_date", T.StringType()),
    T.StructField("watchers", T.LongType()),
    T.StructField("visitingwatchers", T.LongType()),
])

REPORT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("line", T.StringType()),
])

DAILY_TRAFFIC = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("sviews_desktop", T.LongType()),
    T.StructField("sviews_mobile", T.LongType()),
    T.StructField("total_views", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])

SCHEMAS = {
    "pageview_requests": PAGEVIEW_REQUESTS,
    "pageview_hourly": PAGEVIEW_HOURLY,
    "page_info_responses": PAGE_INFO_RESPONSES,
    "revisions": REVISIONS,
    "restriction_dump_lines": RESTRICTION_DUMP_LINES,
    "restriction_changes": RESTRICTION_CHANGES,
    "listed_pages": LISTED_PAGES,
    "report_lines": REPORT_LINES,
    "daily_traffic": DAILY_TRAFFIC,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None):
    """Read one raw table as a file stream with its declared schema.

    A table stored as a folder is streamed from that folder; a table stored as
    a single file is streamed from its parent folder, filtered to that file name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
