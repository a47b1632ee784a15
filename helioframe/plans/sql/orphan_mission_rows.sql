-- Rows of every layer whose mission name matches no mission.
WITH m AS (SELECT DISTINCT mission_name FROM missions),
r AS (
  SELECT 'raw_vector_responses' AS table_name, mission_name FROM raw_vector_responses
  UNION ALL SELECT 'raw_event_responses', mission_name FROM raw_event_responses
  UNION ALL SELECT 'state_vectors', mission_name FROM state_vectors
  UNION ALL SELECT 'space_weather_events', mission_name FROM space_weather_events
  UNION ALL SELECT 'enriched_hours', mission_name FROM enriched_hours)
SELECT table_name, mission_name, CAST(count(*) AS BIGINT) AS rows
FROM r WHERE mission_name IS NULL OR mission_name NOT IN (SELECT mission_name FROM m)
GROUP BY ALL
