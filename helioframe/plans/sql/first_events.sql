-- The first 50 typed events by time (untimed first) and type.
SELECT event_type, event_id, event_time, class_type, location, source_location,
       active_region_number, mission_name, processed_at
FROM space_weather_events
ORDER BY event_time NULLS FIRST, event_type NULLS FIRST, event_id NULLS FIRST,
         class_type NULLS FIRST, location NULLS FIRST, source_location NULLS FIRST,
         active_region_number NULLS FIRST, mission_name NULLS FIRST, processed_at NULLS FIRST
LIMIT 50
