-- Rows per event type and how many carry each field.
SELECT event_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE event_id IS NOT NULL AND event_id <> '') AS BIGINT) AS with_event_id,
       CAST(count(*) FILTER (WHERE event_id = '') AS BIGINT) AS empty_event_id,
       CAST(count(event_time) AS BIGINT) AS with_event_time,
       CAST(count(class_type) AS BIGINT) AS with_class_type,
       CAST(count(location) AS BIGINT) AS with_location,
       CAST(count(source_location) AS BIGINT) AS with_source_location,
       CAST(count(active_region_number) AS BIGINT) AS with_active_region,
       CAST(count(submission_time) AS BIGINT) AS with_submission_time
FROM space_weather_events GROUP BY event_type
