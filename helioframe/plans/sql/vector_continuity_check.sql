-- Position jump against reported speed between consecutive latest vectors of each body.
WITH l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY mission_name, target_body, center, observation_timestamp_utc
      ORDER BY bronze_ingested_at DESC, source_ingestion_run_id DESC, source_response_hash DESC,
               processed_at DESC, x_km, y_km, z_km, vx_km_s, vy_km_s, vz_km_s) AS rn
    FROM state_vectors) WHERE rn = 1),
n AS (
  SELECT *,
         lead(observation_timestamp_utc) OVER w AS nt, lead(x_km) OVER w AS nx,
         lead(y_km) OVER w AS ny, lead(z_km) OVER w AS nz
  FROM l WINDOW w AS (PARTITION BY mission_name, target_body, center ORDER BY observation_timestamp_utc)),
c AS (
  SELECT mission_name, target_body, center, observation_timestamp_utc, nt AS next_timestamp_utc,
         CAST(trunc((epoch_us(nt) - epoch_us(observation_timestamp_utc)) / 1000000) AS BIGINT) AS gap_seconds,
         sqrt((nx - x_km) * (nx - x_km) + (ny - y_km) * (ny - y_km) + (nz - z_km) * (nz - z_km)) AS jump_km,
         sqrt(vx_km_s * vx_km_s + vy_km_s * vy_km_s + vz_km_s * vz_km_s) AS reported_speed_km_s
  FROM n WHERE nt IS NOT NULL)
SELECT mission_name, target_body, center, observation_timestamp_utc, next_timestamp_utc, gap_seconds,
       jump_km, jump_km / gap_seconds AS implied_speed_km_s, reported_speed_km_s,
       CASE WHEN reported_speed_km_s <> 0 THEN jump_km / gap_seconds / reported_speed_km_s END AS speed_ratio
FROM c
