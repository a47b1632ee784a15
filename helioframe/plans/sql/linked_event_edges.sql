-- Distinct links from identified events to the activity ids they list.
WITH e AS (
  SELECT event_type, event_id, unnest(CAST(json_extract(linked_events_json, '$[*]') AS JSON[])) AS el
  FROM space_weather_events
  WHERE event_id IS NOT NULL AND event_id <> '' AND json_valid(linked_events_json)
    AND json_type(linked_events_json) = 'ARRAY')
SELECT DISTINCT event_type, event_id, json_extract_string(el, '$.activityID') AS linked_activity_id
FROM e WHERE json_type(el) = 'OBJECT' AND json_type(el, '$.activityID') = 'VARCHAR'
