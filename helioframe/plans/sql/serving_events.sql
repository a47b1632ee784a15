-- Typed events with UTC event date and hour.
SELECT mission_name, event_type, event_id, event_time,
       CAST(timezone('UTC', event_time) AS DATE) AS event_date,
       CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS event_hour_utc,
       catalog, class_type, location, source_location, active_region_number, version_id, link,
       instruments_json, linked_events_json, sent_notifications_json, note,
       source_ingestion_run_id, source_response_hash, bronze_ingested_at, processed_at
FROM space_weather_events
