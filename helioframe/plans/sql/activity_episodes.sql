-- Runs of consecutive observations at one activity level per tracked body.
WITH t AS (
  SELECT mission_name, target_body, center, observation_timestamp_utc AS ts,
         CASE WHEN has_nearby_x_class_flare THEN 3
              WHEN has_nearby_m_class_flare OR nearby_space_weather_event_count >= 3 THEN 2
              WHEN nearby_space_weather_event_count > 0 THEN 1 ELSE 0 END AS r
  FROM enriched_hours),
i AS (SELECT mission_name, target_body, center, ts, max(r) AS r FROM t GROUP BY ALL),
g AS (
  SELECT *, row_number() OVER (PARTITION BY mission_name, target_body, center ORDER BY ts)
          - row_number() OVER (PARTITION BY mission_name, target_body, center, r ORDER BY ts) AS grp
  FROM i)
SELECT mission_name, target_body, center,
       CASE r WHEN 3 THEN 'high' WHEN 2 THEN 'moderate' WHEN 1 THEN 'low' ELSE 'none' END AS space_weather_activity_level,
       min(ts) AS episode_start, max(ts) AS episode_end, CAST(count(*) AS BIGINT) AS observations
FROM g GROUP BY mission_name, target_body, center, r, grp
