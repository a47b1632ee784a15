-- One vector per mission, body, centre and time: the latest landed copy.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY mission_name, target_body, center, observation_timestamp_utc
    ORDER BY bronze_ingested_at DESC, source_ingestion_run_id DESC, source_response_hash DESC,
             processed_at DESC, x_km, y_km, z_km, vx_km_s, vy_km_s, vz_km_s) AS rn
  FROM state_vectors) WHERE rn = 1
