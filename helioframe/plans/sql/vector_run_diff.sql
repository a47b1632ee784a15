-- The two latest runs of each tracked body compared point by point.
WITH runs AS (
  SELECT mission_name, target_body, center, source_ingestion_run_id AS run_id,
         max(bronze_ingested_at) AS run_at
  FROM state_vectors GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY mission_name, target_body, center ORDER BY run_at DESC, run_id DESC) AS rn
  FROM runs),
pick AS (
  SELECT a.mission_name, a.target_body, a.center, a.run_id AS latest_run_id, b.run_id AS previous_run_id
  FROM ranked a JOIN ranked b
    ON a.mission_name = b.mission_name AND a.target_body = b.target_body AND a.center = b.center
   AND a.rn = 1 AND b.rn = 2),
pts AS (
  SELECT p.mission_name, p.target_body, p.center, l.observation_timestamp_utc AS ts,
         max(sqrt((l.x_km - q.x_km) ^ 2 + (l.y_km - q.y_km) ^ 2 + (l.z_km - q.z_km) ^ 2)) AS change
  FROM pick p
  JOIN state_vectors l ON l.mission_name = p.mission_name AND l.target_body = p.target_body
   AND l.center = p.center AND l.source_ingestion_run_id = p.latest_run_id
  JOIN state_vectors q ON q.mission_name = p.mission_name AND q.target_body = p.target_body
   AND q.center = p.center AND q.source_ingestion_run_id = p.previous_run_id
   AND q.observation_timestamp_utc = l.observation_timestamp_utc
  GROUP BY ALL)
SELECT p.mission_name, p.target_body, p.center, p.latest_run_id, p.previous_run_id,
       CAST(count(pts.ts) AS BIGINT) AS shared_points,
       CAST(count(*) FILTER (WHERE pts.change > 0) AS BIGINT) AS changed_points,
       coalesce(max(pts.change), 0.0) AS max_position_change_km
FROM pick p LEFT JOIN pts ON pts.mission_name = p.mission_name AND pts.target_body = p.target_body
 AND pts.center = p.center
GROUP BY ALL
