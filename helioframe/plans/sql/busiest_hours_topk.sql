-- The twenty enriched observations with the most nearby events.
SELECT mission_name, target_body, observation_timestamp_utc, nearby_space_weather_event_count,
       nearby_event_types_csv, nearby_flare_classes_csv
FROM enriched_hours
ORDER BY nearby_space_weather_event_count DESC, observation_timestamp_utc, mission_name, target_body,
         nearby_event_types_csv, nearby_flare_classes_csv
LIMIT 20
