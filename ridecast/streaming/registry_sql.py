"""DuckDB SQL equivalent of the registry stream's final output table."""

from ridecast.plans.registry_sql import MODELS_CTE

REGISTRY_STATE_STREAM = f"""
    WITH {MODELS_CTE}
    SELECT model_name, max(version) FILTER (stage = 'Production') AS production_version,
           max(version) FILTER (stage = 'Staging') AS staging_version, max(version) AS latest_version,
           count(*) AS n_versions, count(*) FILTER (stage = 'Production') AS n_in_production
    FROM versions GROUP BY model_name"""
