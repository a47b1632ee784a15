-- Daily summary per mission, UTC date and activity level of the timeline.
WITH o AS (SELECT min(observation_timestamp_utc) AS t0 FROM enriched_hours),
t AS (
  SELECT mission_name, CAST(timezone('UTC', observation_timestamp_utc) AS DATE) AS observation_date,
         nearby_space_weather_event_count,
         sqrt(x_km * x_km + y_km * y_km + z_km * z_km) AS d,
         sqrt(vx_km_s * vx_km_s + vy_km_s * vy_km_s + vz_km_s * vz_km_s) AS s,
         CASE WHEN has_nearby_x_class_flare THEN 'high'
              WHEN has_nearby_m_class_flare OR nearby_space_weather_event_count >= 3 THEN 'moderate'
              WHEN nearby_space_weather_event_count > 0 THEN 'low'
              ELSE 'none' END AS lvl
  FROM enriched_hours)
SELECT mission_name, observation_date, lvl AS space_weather_activity_level,
       CAST(count(*) AS BIGINT) AS timeline_hours,
       CAST(sum(nearby_space_weather_event_count) AS BIGINT) AS nearby_space_weather_event_count,
       avg(d) AS avg_earth_moon_distance_km, min(d) AS min_earth_moon_distance_km,
       max(d) AS max_earth_moon_distance_km, avg(s) AS avg_moon_speed_km_s,
       CAST(max(CASE lvl WHEN 'high' THEN 3 WHEN 'moderate' THEN 2 WHEN 'low' THEN 1 ELSE 0 END) AS INTEGER) AS max_space_weather_activity_score
FROM t GROUP BY mission_name, observation_date, lvl
