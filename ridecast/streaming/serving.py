"""Streaming jobs that score prediction requests and detect rate limit breaches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ridecast.functions.times import period_start
from ridecast.operators.registry import VERSION_KEY, get_live_versions
from ridecast.operators.requests import OK
from ridecast.operators.traffic import CALLER_MINUTE, rate_breaches
from ridecast.settings import DEFAULTS, Settings
from ridecast.skew.joins import join_lookup
from ridecast.sources.scratch import materialize
from ridecast.sources.tables import DataDir, read_table
from ridecast.stores.served import ModelScorer
from ridecast.streaming.answers import (
    REJECTIONS_SCHEMA,
    RESPONSES_SCHEMA,
    score_requests,
    checked_requests,
)
from ridecast.streaming.runner import StreamRunner

_CALLS_SCHEMA = "request_id bigint, received_at timestamp_ntz, caller_id bigint, minute_start timestamp_ntz"
_BREACHES_SCHEMA = "caller_id bigint, minute_start timestamp_ntz, n_requests bigint, n_over bigint, first_refused_id bigint"


def request_scoring_stream(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score each incoming request once, using the model versions that were live when the stream started.

    Requests are validated as in ``request_validation``. Every response is appended to ``responses``, which is
    returned. Non-200 responses are also appended to ``rejected_requests`` with the rejection reason.
    """
    runner = StreamRunner(
        spark, "request_scoring", data_dir, output_dir, settings.stream
    )
    responses = runner.history("responses", RESPONSES_SCHEMA, "received_at")
    rejections = runner.history("rejected_requests", REJECTIONS_SCHEMA, "received_at")
    live_versions = get_live_versions(read_table(spark, data_dir, "registry_events"))
    scorer = ModelScorer(spark, data_dir, live_versions)
    served_versions = materialize(
        scorer.versions.join(live_versions, VERSION_KEY, "left_semi")
    )

    def process_batch(requests: DataFrame, batch_id: int) -> None:
        routed_requests = join_lookup(requests, served_versions, ["model_name"])
        new_requests = responses.unseen(batch_id, routed_requests, "request_id")
        new_responses = responses.append(
            batch_id, score_requests(new_requests, scorer, settings.service.confidence)
        )
        rejections.append(batch_id, new_responses.filter(col("status") != OK))

    runner.run(checked_requests(runner.source("api_requests")), process_batch)
    return responses.read().select(
        "request_id", "status", "model_version", "prediction", "confidence"
    )


def rate_limit_stream(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Detect the one-minute tumbling windows in which a caller exceeds the rate limit.

    Each breach records the first request over the limit, which late-arriving requests can still change. Breaches are
    upserted into ``rate_breaches``, which is returned. Requests with a null ``caller_id`` are ignored.
    """
    runner = StreamRunner(spark, "rate_limit", data_dir, output_dir, settings.stream)
    history = runner.history("caller_requests", _CALLS_SCHEMA, "received_at")
    breaches = runner.result_table("rate_breaches", _BREACHES_SCHEMA, CALLER_MINUTE)

    def process_batch(requests: DataFrame, batch_id: int) -> None:
        new_requests = history.append_unseen(batch_id, requests, "request_id")
        prior_requests = history.around(
            batch_id, new_requests, "minute_start", minutes_after=1, same=CALLER_MINUTE
        )
        window_requests = new_requests.unionByName(prior_requests)
        breaches.upsert(
            batch_id,
            rate_breaches(window_requests, settings.service.requests_per_minute),
        )

    identified_requests = runner.source("api_requests").filter("caller_id IS NOT NULL")
    minute_start = period_start("received_at", 1).alias("minute_start")
    runner.run(
        identified_requests.select(
            "request_id", "received_at", "caller_id", minute_start
        ),
        process_batch,
    )
    return breaches.read()
