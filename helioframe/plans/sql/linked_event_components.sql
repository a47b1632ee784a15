-- Connected components of the linked-event graph (ids as undirected nodes).
WITH RECURSIVE links AS (
WITH e AS (
  SELECT event_type, event_id, unnest(CAST(json_extract(linked_events_json, '$[*]') AS JSON[])) AS el
  FROM space_weather_events
  WHERE event_id IS NOT NULL AND event_id <> '' AND json_valid(linked_events_json)
    AND json_type(linked_events_json) = 'ARRAY')
SELECT DISTINCT event_type, event_id, json_extract_string(el, '$.activityID') AS linked_activity_id
FROM e WHERE json_type(el) = 'OBJECT' AND json_type(el, '$.activityID') = 'VARCHAR'
),
e AS (
  SELECT event_id AS src, linked_activity_id AS dst FROM links
  UNION
  SELECT linked_activity_id, event_id FROM links),
walk(node, reach) AS (
  SELECT DISTINCT src, src FROM e
  UNION
  SELECT w.node, e.dst FROM walk w JOIN e ON e.src = w.reach)
SELECT node AS node_id, min(reach) AS component_id, CAST(count(DISTINCT reach) AS BIGINT) AS component_size
FROM walk GROUP BY node
