-- The 50 earliest enriched observations.
SELECT observation_timestamp_utc, target_body, nearby_space_weather_event_count,
       nearby_event_types_csv, nearby_flare_classes_csv, has_nearby_m_class_flare,
       has_nearby_x_class_flare
FROM enriched_hours
ORDER BY observation_timestamp_utc, target_body, nearby_space_weather_event_count,
         nearby_event_types_csv, nearby_flare_classes_csv, has_nearby_m_class_flare,
         has_nearby_x_class_flare
LIMIT 50
