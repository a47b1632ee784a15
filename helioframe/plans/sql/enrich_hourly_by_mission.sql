-- Observations with aggregates of their own mission's events within 6 hours.
SELECT v.observation_timestamp_utc, v.target_body, v.center, v.x_km, v.y_km, v.z_km,
       v.vx_km_s, v.vy_km_s, v.vz_km_s, v.mission_name,
       CAST(count(e.event_id) AS BIGINT) AS nearby_space_weather_event_count,
       CAST(count(*) FILTER (WHERE e.event_type = 'FLR') AS BIGINT) AS nearby_flare_event_count,
       CAST(count(*) FILTER (WHERE e.event_type = 'IPS') AS BIGINT) AS nearby_ips_event_count,
       coalesce(array_to_string(list_sort(list_distinct(list(e.event_type))), ','), '') AS nearby_event_types_csv,
       coalesce(array_to_string(list_sort(list_distinct(list(e.class_type))), ','), '') AS nearby_flare_classes_csv,
       coalesce(bool_or(starts_with(e.class_type, 'M')), false) AS has_nearby_m_class_flare,
       coalesce(bool_or(starts_with(e.class_type, 'X')), false) AS has_nearby_x_class_flare,
       CAST(6 AS INTEGER) AS join_window_hours,
       current_timestamp AS processed_at
FROM state_vectors v
LEFT JOIN space_weather_events e
  ON e.event_time IS NOT NULL AND e.mission_name = v.mission_name
 AND e.event_time BETWEEN v.observation_timestamp_utc - INTERVAL 6 HOUR
                      AND v.observation_timestamp_utc + INTERVAL 6 HOUR
GROUP BY v.observation_timestamp_utc, v.target_body, v.center, v.x_km, v.y_km, v.z_km,
         v.vx_km_s, v.vy_km_s, v.vz_km_s, v.mission_name
