-- Expected, observed, missing and off-grid points of each mission's grid.
WITH g AS (
  SELECT mission_name,
         unnest(generate_series(CAST(mission_start_date AS TIMESTAMP), CAST(mission_end_date AS TIMESTAMP),
                                to_minutes(step_minutes))) AS gt
  FROM missions),
o AS (SELECT DISTINCT mission_name, timezone('UTC', observation_timestamp_utc) AS ot FROM state_vectors),
per_grid AS (
  SELECT g.mission_name, count(*) AS expected_points, count(o.ot) AS observed_points,
         min(CASE WHEN o.ot IS NULL THEN g.gt END) AS first_missing
  FROM g LEFT JOIN o ON o.mission_name = g.mission_name AND o.ot = g.gt GROUP BY g.mission_name),
off AS (
  SELECT o.mission_name, count(*) AS off_grid_points FROM o
  WHERE o.mission_name IN (SELECT mission_name FROM missions)
    AND NOT EXISTS (SELECT 1 FROM g WHERE g.mission_name = o.mission_name AND g.gt = o.ot)
  GROUP BY o.mission_name)
SELECT m.mission_name,
       CAST(coalesce(p.expected_points, 0) AS BIGINT) AS expected_points,
       CAST(coalesce(p.observed_points, 0) AS BIGINT) AS observed_points,
       CAST(coalesce(p.expected_points, 0) - coalesce(p.observed_points, 0) AS BIGINT) AS missing_points,
       CAST(coalesce(f.off_grid_points, 0) AS BIGINT) AS off_grid_points,
       timezone('UTC', p.first_missing) AS first_missing
FROM missions m LEFT JOIN per_grid p ON p.mission_name = m.mission_name
LEFT JOIN off f ON f.mission_name = m.mission_name
