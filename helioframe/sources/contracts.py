"""Column contracts of every layer, one ``StructType`` per table.

``conform`` selects, casts and orders a frame to a contract: extra columns are
dropped and a missing column is an error.  ``require_non_null`` makes a
required column fail the job instead of silently carrying a NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def _schema(ddl: str) -> T.StructType:
    """StructType from ``name type, ...`` text with scalar types only."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


MISSIONS = _schema(
    "mission_name string, target_command string, target_body string, center_code string, "
    "center string, mission_start_date date, mission_end_date date, step_minutes int, "
    "created_at timestamp, notes string"
)

API_FETCHES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("ingestion_run_id", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("source_endpoint", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("request_url", T.StringType()),
        T.StructField(
            "request_params",
            T.ArrayType(
                T.StructType(
                    [T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]
                )
            ),
        ),
        T.StructField("response_status_code", T.IntegerType()),
        T.StructField("response_body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("mission_name", T.StringType()),
    ]
)

RAW_VECTOR_RESPONSES = _schema(
    "ingestion_run_id string, source_system string, source_endpoint string, request_url string, "
    "request_params_json string, response_status_code int, response_body string, "
    "response_hash string, ingested_at timestamp, ingested_date date, mission_name string, "
    "mission_start_date date, mission_end_date date"
)

RAW_EVENT_RESPONSES = _schema(
    "ingestion_run_id string, source_system string, source_endpoint string, event_type string, "
    "request_url string, request_params_json string, response_status_code int, "
    "response_body string, response_hash string, ingested_at timestamp, ingested_date date, "
    "mission_name string, mission_start_date date, mission_end_date date"
)

STATE_VECTORS = _schema(
    "source_ingestion_run_id string, source_response_hash string, target_body string, "
    "center string, observation_julian_date double, observation_timestamp_utc timestamp, "
    "x_km double, y_km double, z_km double, vx_km_s double, vy_km_s double, vz_km_s double, "
    "mission_name string, bronze_ingested_at timestamp, processed_at timestamp"
)

SPACE_WEATHER_EVENTS = _schema(
    "source_ingestion_run_id string, source_response_hash string, event_type string, "
    "event_id string, catalog string, event_time timestamp, event_start_time timestamp, "
    "event_peak_time timestamp, event_end_time timestamp, submission_time timestamp, "
    "version_id int, location string, source_location string, active_region_number int, "
    "class_type string, link string, instruments_json string, linked_events_json string, "
    "sent_notifications_json string, note string, mission_name string, "
    "bronze_ingested_at timestamp, processed_at timestamp"
)

FLAT_EVENTS = T.StructType(
    SPACE_WEATHER_EVENTS.fields[:2]
    + [T.StructField("array_position", T.IntegerType())]
    + SPACE_WEATHER_EVENTS.fields[2:]
)

ENRICHED_HOURS = _schema(
    "observation_timestamp_utc timestamp, target_body string, center string, x_km double, "
    "y_km double, z_km double, vx_km_s double, vy_km_s double, vz_km_s double, "
    "mission_name string, nearby_space_weather_event_count bigint, "
    "nearby_flare_event_count bigint, nearby_ips_event_count bigint, "
    "nearby_event_types_csv string, nearby_flare_classes_csv string, "
    "has_nearby_m_class_flare boolean, has_nearby_x_class_flare boolean, "
    "join_window_hours int, processed_at timestamp"
)

MISSION_TIMELINE = _schema(
    "mission_name string, observation_timestamp_utc timestamp, mission_elapsed_hours bigint, "
    "target_body string, center string, earth_moon_distance_km double, moon_speed_km_s double, "
    "x_km double, y_km double, z_km double, vx_km_s double, vy_km_s double, vz_km_s double, "
    "nearby_space_weather_event_count bigint, nearby_event_types_csv string, "
    "nearby_flare_classes_csv string, has_nearby_m_class_flare boolean, "
    "has_nearby_x_class_flare boolean, space_weather_activity_level string, "
    "processed_at timestamp"
)

SERVING_TIMELINE = _schema(
    "mission_name string, observation_timestamp_utc timestamp, observation_date date, "
    "observation_hour_utc int, mission_elapsed_hours bigint, target_body string, center string, "
    "earth_moon_distance_km double, moon_speed_km_s double, x_km double, y_km double, "
    "z_km double, vx_km_s double, vy_km_s double, vz_km_s double, "
    "nearby_space_weather_event_count bigint, nearby_event_types_csv string, "
    "nearby_flare_classes_csv string, has_nearby_m_class_flare boolean, "
    "has_nearby_x_class_flare boolean, space_weather_activity_level string, "
    "space_weather_activity_score int, processed_at timestamp"
)

SERVING_EVENTS = _schema(
    "mission_name string, event_type string, event_id string, event_time timestamp, "
    "event_date date, event_hour_utc int, catalog string, class_type string, location string, "
    "source_location string, active_region_number int, version_id int, link string, "
    "instruments_json string, linked_events_json string, sent_notifications_json string, "
    "note string, source_ingestion_run_id string, source_response_hash string, "
    "bronze_ingested_at timestamp, processed_at timestamp"
)

DAILY_ACTIVITY_SUMMARY = _schema(
    "mission_name string, observation_date date, space_weather_activity_level string, "
    "timeline_hours bigint, nearby_space_weather_event_count bigint, "
    "avg_earth_moon_distance_km double, min_earth_moon_distance_km double, "
    "max_earth_moon_distance_km double, avg_moon_speed_km_s double, "
    "max_space_weather_activity_score int"
)

INGESTION_RUNS = T.StructType(
    [
        T.StructField("ingestion_run_id", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("records_requested", T.LongType()),
        T.StructField("records_written", T.LongType()),
        T.StructField("failed_responses", T.LongType()),
        T.StructField("run_started_at", T.TimestampType()),
        T.StructField("run_finished_at", T.TimestampType()),
        T.StructField(
            "response_statuses",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("source_endpoint", T.StringType()),
                        T.StructField("response_status_code", T.IntegerType()),
                    ]
                )
            ),
        ),
    ]
)

TABLES: dict[str, T.StructType] = {
    "missions": MISSIONS,
    "api_fetches": API_FETCHES,
    "raw_vector_responses": RAW_VECTOR_RESPONSES,
    "raw_event_responses": RAW_EVENT_RESPONSES,
    "state_vectors": STATE_VECTORS,
    "space_weather_events": SPACE_WEATHER_EVENTS,
    "enriched_hours": ENRICHED_HOURS,
}


def cast_to(df: DataFrame, fields: list[T.StructField] | T.StructType) -> DataFrame:
    """Select ``fields`` in order, casting only columns whose type differs.

    Built as one ``select`` by name or one ``selectExpr``, so a wide contract
    costs a single call to the JVM.
    """
    fields = list(fields)
    current = {f.name: f.dataType for f in df.schema.fields}
    if all(current.get(f.name) == f.dataType for f in fields):
        return df.select(*[f.name for f in fields])
    return df.selectExpr(*[
        f"`{f.name}`" if current.get(f.name) == f.dataType
        else f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in fields
    ])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select, cast and order ``df`` to ``schema``; a missing column raises."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns for contract: {missing}")
    return cast_to(df, schema)


def _required(column: str) -> Column:
    return F.when(
        F.col(column).isNull(), F.raise_error(F.lit(f"required column {column} is NULL"))
    ).otherwise(F.col(column))


def require_non_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fail the job when any of ``columns`` holds a NULL (checked on executors)."""
    if not columns:
        return df
    return df.select(
        [_required(c).alias(c) if c in columns else F.col(c) for c in df.columns]
    )
