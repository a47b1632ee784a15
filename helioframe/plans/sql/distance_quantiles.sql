-- Exact distance quantiles per tracked body over the latest copy of each instant.
WITH l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY mission_name, target_body, center, observation_timestamp_utc
      ORDER BY bronze_ingested_at DESC, source_ingestion_run_id DESC, source_response_hash DESC,
               processed_at DESC, x_km, y_km, z_km, vx_km_s, vy_km_s, vz_km_s) AS rn
    FROM state_vectors) WHERE rn = 1)
SELECT mission_name, target_body, center, CAST(count(*) AS BIGINT) AS points,
       quantile_cont(sqrt(x_km * x_km + y_km * y_km + z_km * z_km), 0.5) AS p50_distance_km,
       quantile_cont(sqrt(x_km * x_km + y_km * y_km + z_km * z_km), 0.9) AS p90_distance_km,
       quantile_cont(sqrt(x_km * x_km + y_km * y_km + z_km * z_km), 0.99) AS p99_distance_km
FROM l GROUP BY mission_name, target_body, center
