-- Distance from the Moon and relative speed of every body other than the Moon.
WITH latest AS (
  SELECT * FROM state_vectors WHERE target_body <> 'moon'
  QUALIFY row_number() OVER (
    PARTITION BY mission_name, target_body, center, observation_timestamp_utc
    ORDER BY bronze_ingested_at DESC, source_ingestion_run_id DESC, source_response_hash DESC, processed_at DESC,
             x_km, y_km, z_km, vx_km_s, vy_km_s, vz_km_s) = 1),
moon AS (
  SELECT * FROM state_vectors WHERE target_body = 'moon'
  QUALIFY row_number() OVER (
    PARTITION BY center, observation_timestamp_utc
    ORDER BY bronze_ingested_at DESC, source_ingestion_run_id DESC, source_response_hash DESC, processed_at DESC,
             x_km, y_km, z_km, vx_km_s, vy_km_s, vz_km_s) = 1)
SELECT l.mission_name, l.target_body, l.center, l.observation_timestamp_utc,
       CASE WHEN l.center = 'moon' THEN sqrt(l.x_km ^ 2 + l.y_km ^ 2 + l.z_km ^ 2)
            ELSE sqrt((l.x_km - m.x_km) ^ 2 + (l.y_km - m.y_km) ^ 2 + (l.z_km - m.z_km) ^ 2) END AS moon_distance_km,
       CASE WHEN l.center = 'moon' THEN sqrt(l.vx_km_s ^ 2 + l.vy_km_s ^ 2 + l.vz_km_s ^ 2)
            ELSE sqrt((l.vx_km_s - m.vx_km_s) ^ 2 + (l.vy_km_s - m.vy_km_s) ^ 2 + (l.vz_km_s - m.vz_km_s) ^ 2)
       END AS relative_speed_km_s
FROM latest l LEFT JOIN moon m USING (center, observation_timestamp_utc)
