-- Hours per activity level per mission, with the share above none.
WITH t AS (
  SELECT mission_name,
         CASE WHEN has_nearby_x_class_flare THEN 'high'
              WHEN has_nearby_m_class_flare OR nearby_space_weather_event_count >= 3 THEN 'moderate'
              WHEN nearby_space_weather_event_count > 0 THEN 'low'
              ELSE 'none' END AS lvl
  FROM enriched_hours)
SELECT mission_name,
       CAST(count(*) FILTER (WHERE lvl = 'none') AS BIGINT) AS none_hours,
       CAST(count(*) FILTER (WHERE lvl = 'low') AS BIGINT) AS low_hours,
       CAST(count(*) FILTER (WHERE lvl = 'moderate') AS BIGINT) AS moderate_hours,
       CAST(count(*) FILTER (WHERE lvl = 'high') AS BIGINT) AS high_hours,
       CAST(count(*) AS BIGINT) AS total_hours,
       count(*) FILTER (WHERE lvl <> 'none') / count(*) AS active_share
FROM t GROUP BY mission_name
