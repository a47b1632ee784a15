-- Per-mission enrichment totals for windows of 1, 3, 6, 12 and 24 hours.
SELECT CAST(1 AS INTEGER) AS window_hours, CAST(count(*) AS BIGINT) AS observations,
       CAST(count(*) FILTER (WHERE nearby_event_types_csv <> '') AS BIGINT) AS observations_with_events,
       CAST(coalesce(sum(nearby_space_weather_event_count), 0) AS BIGINT) AS total_event_count,
       CAST(count(*) FILTER (WHERE has_nearby_x_class_flare) AS BIGINT) AS high_flag_rows
FROM (SELECT v.observation_timestamp_utc, v.target_body, v.center, v.x_km, v.y_km, v.z_km,
       v.vx_km_s, v.vy_km_s, v.vz_km_s, v.mission_name,
       CAST(count(e.event_id) AS BIGINT) AS nearby_space_weather_event_count,
       CAST(count(*) FILTER (WHERE e.event_type = 'FLR') AS BIGINT) AS nearby_flare_event_count,
       CAST(count(*) FILTER (WHERE e.event_type = 'IPS') AS BIGINT) AS nearby_ips_event_count,
       coalesce(array_to_string(list_sort(list_distinct(list(e.event_type))), ','), '') AS nearby_event_types_csv,
       coalesce(array_to_string(list_sort(list_distinct(list(e.class_type))), ','), '') AS nearby_flare_classes_csv,
       coalesce(bool_or(starts_with(e.class_type, 'M')), false) AS has_nearby_m_class_flare,
       coalesce(bool_or(starts_with(e.class_type, 'X')), false) AS has_nearby_x_class_flare,
       CAST(1 AS INTEGER) AS join_window_hours
FROM state_vectors v
LEFT JOIN space_weather_events e
  ON e.event_time IS NOT NULL AND e.mission_name = v.mission_name
 AND e.event_time BETWEEN v.observation_timestamp_utc - INTERVAL 1 HOUR
                      AND v.observation_timestamp_utc + INTERVAL 1 HOUR
GROUP BY v.observation_timestamp_utc, v.target_body, v.center, v.x_km, v.y_km, v.z_km,
         v.vx_km_s, v.vy_km_s, v.vz_km_s, v.mission_name) w1
UNION ALL
SELECT CAST(3 AS INTEGER) AS window_hours, CAST(count(*) AS BIGINT) AS observations,
       CAST(count(*) FILTER (WHERE nearby_event_types_csv <> '') AS BIGINT) AS observations_with_events,
       CAST(coalesce(sum(nearby_space_weather_event_count), 0) AS BIGINT) AS total_event_count,
       CAST(count(*) FILTER (WHERE has_nearby_x_class_flare) AS BIGINT) AS high_flag_rows
FROM (SELECT v.observation_timestamp_utc, v.target_body, v.center, v.x_km, v.y_km, v.z_km,
       v.vx_km_s, v.vy_km_s, v.vz_km_s, v.mission_name,
       CAST(count(e.event_id) AS BIGINT) AS nearby_space_weather_event_count,
       CAST(count(*) FILTER (WHERE e.event_type = 'FLR') AS BIGINT) AS nearby_flare_event_count,
       CAST(count(*) FILTER (WHERE e.event_type = 'IPS') AS BIGINT) AS nearby_ips_event_count,
       coalesce(array_to_string(list_sort(list_distinct(list(e.event_type))), ','), '') AS nearby_event_types_csv,
       coalesce(array_to_string(list_sort(list_distinct(list(e.class_type))), ','), '') AS nearby_flare_classes_csv,
       coalesce(bool_or(starts_with(e.class_type, 'M')), false) AS has_nearby_m_class_flare,
       coalesce(bool_or(starts_with(e.class_type, 'X')), false) AS has_nearby_x_class_flare,
       CAST(3 AS INTEGER) AS join_window_hours
FROM state_vectors v
LEFT JOIN space_weather_events e
  ON e.event_time IS NOT NULL AND e.mission_name = v.mission_name
 AND e.event_time BETWEEN v.observation_timestamp_utc - INTERVAL 3 HOUR
                      AND v.observation_timestamp_utc + INTERVAL 3 HOUR
GROUP BY v.observation_timestamp_utc, v.target_body, v.center, v.x_km, v.y_km, v.z_km,
         v.vx_km_s, v.vy_km_s, v.vz_km_s, v.mission_name) w3
UNION ALL
SELECT CAST(6 AS INTEGER) AS window_hours, CAST(count(*) AS BIGINT) AS observations,
       CAST(count(*) FILTER (WHERE nearby_event_types_csv <> '') AS BIGINT) AS observations_with_events,
       CAST(coalesce(sum(nearby_space_weather_event_count), 0) AS BIGINT) AS total_event_count,
       CAST(count(*) FILTER (WHERE has_nearby_x_class_flare) AS BIGINT) AS high_flag_rows
FROM (SELECT v.observation_timestamp_utc, v.target_body, v.center, v.x_km, v.y_km, v.z_km,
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
         v.vx_km_s, v.vy_km_s, v.vz_km_s, v.mission_name) w6
UNION ALL
SELECT CAST(12 AS INTEGER) AS window_hours, CAST(count(*) AS BIGINT) AS observations,
       CAST(count(*) FILTER (WHERE nearby_event_types_csv <> '') AS BIGINT) AS observations_with_events,
       CAST(coalesce(sum(nearby_space_weather_event_count), 0) AS BIGINT) AS total_event_count,
       CAST(count(*) FILTER (WHERE has_nearby_x_class_flare) AS BIGINT) AS high_flag_rows
FROM (SELECT v.observation_timestamp_utc, v.target_body, v.center, v.x_km, v.y_km, v.z_km,
       v.vx_km_s, v.vy_km_s, v.vz_km_s, v.mission_name,
       CAST(count(e.event_id) AS BIGINT) AS nearby_space_weather_event_count,
       CAST(count(*) FILTER (WHERE e.event_type = 'FLR') AS BIGINT) AS nearby_flare_event_count,
       CAST(count(*) FILTER (WHERE e.event_type = 'IPS') AS BIGINT) AS nearby_ips_event_count,
       coalesce(array_to_string(list_sort(list_distinct(list(e.event_type))), ','), '') AS nearby_event_types_csv,
       coalesce(array_to_string(list_sort(list_distinct(list(e.class_type))), ','), '') AS nearby_flare_classes_csv,
       coalesce(bool_or(starts_with(e.class_type, 'M')), false) AS has_nearby_m_class_flare,
       coalesce(bool_or(starts_with(e.class_type, 'X')), false) AS has_nearby_x_class_flare,
       CAST(12 AS INTEGER) AS join_window_hours
FROM state_vectors v
LEFT JOIN space_weather_events e
  ON e.event_time IS NOT NULL AND e.mission_name = v.mission_name
 AND e.event_time BETWEEN v.observation_timestamp_utc - INTERVAL 12 HOUR
                      AND v.observation_timestamp_utc + INTERVAL 12 HOUR
GROUP BY v.observation_timestamp_utc, v.target_body, v.center, v.x_km, v.y_km, v.z_km,
         v.vx_km_s, v.vy_km_s, v.vz_km_s, v.mission_name) w12
UNION ALL
SELECT CAST(24 AS INTEGER) AS window_hours, CAST(count(*) AS BIGINT) AS observations,
       CAST(count(*) FILTER (WHERE nearby_event_types_csv <> '') AS BIGINT) AS observations_with_events,
       CAST(coalesce(sum(nearby_space_weather_event_count), 0) AS BIGINT) AS total_event_count,
       CAST(count(*) FILTER (WHERE has_nearby_x_class_flare) AS BIGINT) AS high_flag_rows
FROM (SELECT v.observation_timestamp_utc, v.target_body, v.center, v.x_km, v.y_km, v.z_km,
       v.vx_km_s, v.vy_km_s, v.vz_km_s, v.mission_name,
       CAST(count(e.event_id) AS BIGINT) AS nearby_space_weather_event_count,
       CAST(count(*) FILTER (WHERE e.event_type = 'FLR') AS BIGINT) AS nearby_flare_event_count,
       CAST(count(*) FILTER (WHERE e.event_type = 'IPS') AS BIGINT) AS nearby_ips_event_count,
       coalesce(array_to_string(list_sort(list_distinct(list(e.event_type))), ','), '') AS nearby_event_types_csv,
       coalesce(array_to_string(list_sort(list_distinct(list(e.class_type))), ','), '') AS nearby_flare_classes_csv,
       coalesce(bool_or(starts_with(e.class_type, 'M')), false) AS has_nearby_m_class_flare,
       coalesce(bool_or(starts_with(e.class_type, 'X')), false) AS has_nearby_x_class_flare,
       CAST(24 AS INTEGER) AS join_window_hours
FROM state_vectors v
LEFT JOIN space_weather_events e
  ON e.event_time IS NOT NULL AND e.mission_name = v.mission_name
 AND e.event_time BETWEEN v.observation_timestamp_utc - INTERVAL 24 HOUR
                      AND v.observation_timestamp_utc + INTERVAL 24 HOUR
GROUP BY v.observation_timestamp_utc, v.target_body, v.center, v.x_km, v.y_km, v.z_km,
         v.vx_km_s, v.vy_km_s, v.vz_km_s, v.mission_name) w24
