-- The 25 earliest typed state vectors.
SELECT source_ingestion_run_id, target_body, center, observation_timestamp_utc, x_km, y_km, z_km,
       vx_km_s, vy_km_s, vz_km_s, mission_name, processed_at
FROM state_vectors
ORDER BY observation_timestamp_utc, mission_name, target_body, center, source_ingestion_run_id,
         x_km, y_km, z_km, vx_km_s, vy_km_s, vz_km_s, processed_at
LIMIT 25
