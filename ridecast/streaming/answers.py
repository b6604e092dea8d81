"""Validation and scoring steps shared by the prediction request streams."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from ridecast.operators.requests import (
    OK,
    SERVER_ERROR,
    with_network_inputs,
    with_validation_status,
)
from ridecast.operators.rides import NETWORK_INPUTS
from ridecast.stores.served import ModelScorer

REJECTIONS_SCHEMA = "request_id bigint, received_at timestamp_ntz, model_name string, status int, problem string, field string"
RESPONSES_SCHEMA = (
    f"{REJECTIONS_SCHEMA}, model_version bigint, prediction double, confidence double"
)


def checked_requests(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Validate requests and select their metadata, validation result, model inputs and ``extra_cols``."""
    # This call order lets input extraction and validation read the feature map in the same projection.
    return with_validation_status(with_network_inputs(requests)).select(
        "request_id",
        "received_at",
        "model_name",
        "status",
        "problem",
        "field",
        "route_id",
        *NETWORK_INPUTS,
        *extra_cols,
    )


def score_requests(
    requests: DataFrame, scorer: ModelScorer, confidence: float
) -> DataFrame:
    """Score validated requests using their ``version`` column. Valid requests that can't be scored get status 500."""
    is_valid = col("status") == OK
    has_prediction = isnotnull("prediction")
    has_no_model = is_valid & ~has_prediction
    response_cols = {
        "status": when(has_no_model, SERVER_ERROR).otherwise(col("status")),
        "problem": when(has_no_model, "no_model").otherwise(col("problem")),
        "model_version": when(has_prediction, col("version")),
        "confidence": when(has_prediction, confidence),
    }
    return scorer.score(
        requests.withColumn("version", when(is_valid, col("version")))
    ).withColumns(response_cols)
