"""Health metrics for the service and its weather provider."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, to_date

from weatherframe.operators.blocks import decode_blocks, deduplicate_fetches, is_usable
from weatherframe.operators.demand import request_date


def outcome_shares(responses_by_route: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the request count and share of each outcome, per route and day."""
    outcomes = (
        responses.select(request_date(), lit(route).alias("route"), "reason", "code")
        for route, responses in responses_by_route.items()
    )
    counts = (
        reduce(DataFrame.unionByName, outcomes)
        .groupBy("request_date", "route", "reason", "code")
        .agg(count("*").alias("n_requests"))
    )
    total_requests = F.sum("n_requests").over(
        Window.partitionBy("request_date", "route")
    )
    return counts.withColumn("share", col("n_requests") / total_requests)


def provider_reliability(payloads: DataFrame) -> DataFrame:
    """Count retries, failures and unusable responses per day and endpoint."""
    attempt_columns = ["fetch_id", "fetched_at", "endpoint", "attempt", "http_status"]
    validated = decode_blocks(payloads).select(*attempt_columns, "verdict")
    without_payload = payloads.filter(col("payload").isNull()).select(*attempt_columns)
    attempts = deduplicate_fetches(
        validated.unionByName(without_payload, allowMissingColumns=True)
    )
    is_failure = col("verdict").isNull()
    is_retry = col("attempt") > 1
    return attempts.groupBy(to_date("fetched_at").alias("fetch_date"), "endpoint").agg(
        count("*").alias("n_attempts"),
        count_if(is_retry).alias("n_retries"),
        count_if(is_failure).alias("n_failed"),
        count_if(is_failure & col("http_status").isNull()).alias("n_no_reply"),
        count_if(is_retry & ~is_failure).alias("n_recovered"),
        count_if(~is_usable()).alias("n_unusable"),
        (count_if(is_usable()) / count("*")).alias("usable_share"),
    )
