"""Input table schemas. Timestamps are timezone-naive and represent UTC."""

# A serialized neural network: optional scaler parameters and dense layers.
NETWORK_SCHEMA = (
    "scaler_mean array<double>, scaler_std array<double>, "
    "layers array<struct<weights:array<array<double>>,bias:array<double>>>"
)

SCHEMAS = {
    "feed_files": "feed_id bigint, file_name string, delivered_at timestamp_ntz, content string",
    "routes": "route_id string, route_short_name string, agency_id bigint, route_long_name string, route_type int",
    "trips": "trip_id string, route_id string, service_id string, shape_id bigint",
    "trip_records": (
        "record_id bigint, route_id string, stop_id string, direction_id int, observed_at timestamp_ntz, "
        "distance double, speed double, passenger_count int, travel_time double"
    ),
    "api_requests": (
        "request_id bigint, received_at timestamp_ntz, logged_at timestamp_ntz, model_name string, "
        "worker_id bigint, caller_id bigint, route_id string, stop_id string, request_time string, "
        "features map<string,string>, additional_context map<string,string>, latency_ms double, failed boolean"
    ),
    "telemetry": (
        "snapshot_id bigint, instance_id bigint, model_name string, checked_at timestamp_ntz, "
        "measured_at timestamp_ntz, error_rate double, latency_p95 double, request_count bigint"
    ),
    "runs": (
        "run_id string, experiment_id bigint, experiment_name string, run_name string, status string, "
        "start_time bigint, end_time bigint, params map<string,string>, tags map<string,string>"
    ),
    "run_logs": (
        "log_id bigint, run_id string, kind string, name string, metric_value double, text_value string, "
        "step bigint, logged_at timestamp_ntz"
    ),
    "run_predictions": (
        "prediction_id string, run_id string, route_id string, predicted_at timestamp_ntz, "
        "predicted double, actual double"
    ),
    "feedback": "feedback_id bigint, prediction_id string, actual_value double, received_at timestamp_ntz",
    "registry_events": (
        "event_id bigint, model_name string, version bigint, stage string, changed_at timestamp_ntz, run_id string"
    ),
    "model_weights": f"model_name string, version bigint, {NETWORK_SCHEMA}",
}
