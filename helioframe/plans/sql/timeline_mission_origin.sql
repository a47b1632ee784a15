-- Timeline rows with whole hours since each mission's first observation.
WITH o AS (SELECT mission_name, min(observation_timestamp_utc) AS t0 FROM enriched_hours GROUP BY mission_name)
SELECT e.mission_name, observation_timestamp_utc,
       CAST((CAST(floor(epoch(observation_timestamp_utc)) AS BIGINT) - CAST(floor(epoch(o.t0)) AS BIGINT)) // 3600 AS BIGINT) AS mission_elapsed_hours,
       target_body, center,
       sqrt(x_km * x_km + y_km * y_km + z_km * z_km) AS earth_moon_distance_km,
       sqrt(vx_km_s * vx_km_s + vy_km_s * vy_km_s + vz_km_s * vz_km_s) AS moon_speed_km_s,
       x_km, y_km, z_km, vx_km_s, vy_km_s, vz_km_s,
       nearby_space_weather_event_count, nearby_event_types_csv, nearby_flare_classes_csv,
       has_nearby_m_class_flare, has_nearby_x_class_flare,
       CASE WHEN has_nearby_x_class_flare THEN 'high'
            WHEN has_nearby_m_class_flare OR nearby_space_weather_event_count >= 3 THEN 'moderate'
            WHEN nearby_space_weather_event_count > 0 THEN 'low'
            ELSE 'none' END AS space_weather_activity_level,
       current_timestamp AS processed_at
FROM enriched_hours e JOIN o ON e.mission_name = o.mission_name
