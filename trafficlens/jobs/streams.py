"""Streaming jobs: the daily referral table and the restriction state, maintained continuously."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens import settings
from trafficlens.jobs import common
from trafficlens.session import run_dir, unique_name
from trafficlens.streaming.referral_counts import run_referral_stream
from trafficlens.streaming.restriction_state import run_restriction_stream


def streaming_referral_counts(spark: SparkSession, data_dir: str,
                              data_threshold: int = settings.DATA_THRESHOLD,
                              work: str | None = None, table: str | None = None) -> DataFrame:
    """Daily referral table maintained from the request log read as a stream (resumable via ``work``)."""
    work = work or run_dir(spark, "referral_stream")
    table = table or unique_name("daily_referrals_stream")
    return run_referral_stream(spark, data_dir, common.hourly(spark, data_dir), table, work, data_threshold)


def streaming_restriction_state(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Every page's current restriction state from the change-event stream (resumable via ``work``)."""
    return run_restriction_stream(spark, data_dir, work or run_dir(spark, "restriction_stream"))
