-- Every observation/event pair of one mission within six hours.
SELECT v.mission_name, v.target_body, v.center, v.observation_timestamp_utc,
       v.source_ingestion_run_id, e.event_type, e.event_id, e.event_time, e.class_type,
       CAST(trunc((epoch_us(e.event_time) - epoch_us(v.observation_timestamp_utc)) / 1000000) AS BIGINT) AS offset_seconds
FROM state_vectors v JOIN space_weather_events e
  ON e.mission_name = v.mission_name AND e.event_time IS NOT NULL
 AND e.event_time BETWEEN v.observation_timestamp_utc - INTERVAL 6 HOUR
                      AND v.observation_timestamp_utc + INTERVAL 6 HOUR
