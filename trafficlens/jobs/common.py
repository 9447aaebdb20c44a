"""Input loading shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens.sources.tables import read_table


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pageview_requests")


def hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pageview_hourly")


def page_info_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_info_responses")


def revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "revisions")


def dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "restriction_dump_lines")


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "restriction_changes")


def listed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listed_pages")


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_lines")


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_traffic")
