-- Daily summary from vectors enriched with each mission's own events.
WITH enriched AS (
SELECT v.observation_timestamp_utc, v.target_body, v.center, v.x_km, v.y_km, v.z_km,
       v.vx_km_s, v.vy_km_s, v.vz_km_s, v.mission_name,
       CAST(count(e.event_id) AS BIGINT) AS nearby_space_weather_event_count,
       CAST(count(*) FILTER (WHERE e.event_type = 'FLR') AS BIGINT) AS nearby_flare_event_count,
       CAST(count(*) FILTER (WHERE e.event_type = 'IPS') AS BIGINT) AS nearby_ips_event_count,
       coalesce(array_to_string(list_sort(list_distinct(list(e.event_type))), ','), '') AS nearby_event_types_csv,
       coalesce(array_to_string(list_sort(list_distinct(list(e.class_type))), ','), '') AS nearby_flare_classes_csv,
       coalesce(bool_or(starts_with(e.class_type, 'M')), false) AS has_nearby_m_class_flare,
       coalesce(bool_or(starts_with(e.class_type, 'X')), false) AS has_nearby_x_class_flare,
       CAST(6 AS INTEGER) AS join_window_hours
FROM state_vectors v
LEFT JOIN space_weather_events e
  ON e.event_time IS NOT NULL AND e.mission_name = v.mission_name
 AND e.event_time BETWEEN v.observation_timestamp_utc - INTERVAL 6 HOUR
                      AND v.observation_timestamp_utc + INTERVAL 6 HOUR
GROUP BY v.observation_timestamp_utc, v.target_body, v.center, v.x_km, v.y_km, v.z_km,
         v.vx_km_s, v.vy_km_s, v.vz_km_s, v.mission_name
),
t AS (
  SELECT mission_name, CAST(timezone('UTC', observation_timestamp_utc) AS DATE) AS observation_date,
         nearby_space_weather_event_count,
         sqrt(x_km * x_km + y_km * y_km + z_km * z_km) AS d,
         sqrt(vx_km_s * vx_km_s + vy_km_s * vy_km_s + vz_km_s * vz_km_s) AS s,
         CASE WHEN has_nearby_x_class_flare THEN 'high'
              WHEN has_nearby_m_class_flare OR nearby_space_weather_event_count >= 3 THEN 'moderate'
              WHEN nearby_space_weather_event_count > 0 THEN 'low'
              ELSE 'none' END AS lvl
  FROM enriched)
SELECT mission_name, observation_date, lvl AS space_weather_activity_level,
       CAST(count(*) AS BIGINT) AS timeline_hours,
       CAST(sum(nearby_space_weather_event_count) AS BIGINT) AS nearby_space_weather_event_count,
       avg(d) AS avg_earth_moon_distance_km, min(d) AS min_earth_moon_distance_km,
       max(d) AS max_earth_moon_distance_km, avg(s) AS avg_moon_speed_km_s,
       CAST(max(CASE lvl WHEN 'high' THEN 3 WHEN 'moderate' THEN 2 WHEN 'low' THEN 1 ELSE 0 END) AS INTEGER) AS max_space_weather_activity_score
FROM t GROUP BY mission_name, observation_date, lvl
