"""Jobs over the load-test clients' request log and captured pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slocast.operators import pages as P
from slocast.operators import requests as Q
from slocast.session import scratch_path
from slocast.sources.sinks import stored
from slocast.sources.tables import read_table
from slocast.sources.topics import write_topic_dump


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.request_facts(read_table(spark, tables_dir, "page_requests"))


def request_latencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request with latency and failure flags."""
    return Q.request_latencies(_facts(spark, tables_dir))


def request_type_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page type counts and latency extremes."""
    return Q.request_type_stats(_facts(spark, tables_dir))


def session_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed sessions with their size and duration."""
    return Q.session_stats(_facts(spark, tables_dir))


def running_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running integer mean latency per client machine."""
    return Q.running_latency(_facts(spark, tables_dir))


def workload_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly requests per page category and their share."""
    return Q.workload_mix(_facts(spark, tables_dir), read_table(spark, tables_dir, "page_kinds"))


def hourly_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed and empty-result requests per page type and hour."""
    return Q.hourly_error_rate(_facts(spark, tables_dir))


def latency_percentiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate latency percentiles per page type."""
    return Q.latency_percentiles_by_type(_facts(spark, tables_dir))


def distinct_sessions_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct sessions and clients per hour."""
    return Q.distinct_sessions_per_hour(read_table(spark, tables_dir, "page_requests"))


def requests_to_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the latency messages of the request log to a topic dump; returns what was published."""
    messages = stored(Q.requests_to_responses(_facts(spark, tables_dir)), "response-messages")
    write_topic_dump(messages, scratch_path(spark, "responsetime"), "responsetime")
    return messages


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transition table of page types in real sessions."""
    return Q.page_transitions(_facts(spark, tables_dir))


def _captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_captures")


def extract_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embedded image paths of captured pages."""
    return P.extract_assets(_captures(spark, tables_dir))


def extract_item_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item ids linked from captured pages."""
    return P.extract_item_ids(_captures(spark, tables_dir))


def extract_page_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page numbers of paginated links."""
    return P.extract_page_numbers(_captures(spark, tables_dir))


def extract_min_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum bids from hidden form fields."""
    return P.extract_min_bids(_captures(spark, tables_dir))


def extract_max_qty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum quantities from hidden form fields."""
    return P.extract_max_qty(_captures(spark, tables_dir))


def most_linked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most linked items."""
    return P.most_linked_items(P.extract_item_ids(_captures(spark, tables_dir)))


def capture_size_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured page sizes per page type."""
    types = (read_table(spark, tables_dir, "page_requests").select("request_id", "request_type")
             .dropDuplicates(["request_id"]))
    return P.capture_size_by_type(_captures(spark, tables_dir), types)
