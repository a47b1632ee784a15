-- Distinct timed events by type and UTC hour of day, with the share of the type.
WITH t AS (
  SELECT DISTINCT event_type, event_id,
         CASE WHEN event_id IS NULL THEN class_type END AS k_class,
         CASE WHEN event_id IS NULL THEN location END AS k_loc,
         CASE WHEN event_id IS NULL THEN source_location END AS k_src,
         event_time
  FROM space_weather_events WHERE event_time IS NOT NULL),
c AS (
  SELECT event_type, CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS hour_of_day,
         count(*) AS events
  FROM t GROUP BY ALL)
SELECT event_type, hour_of_day, CAST(events AS BIGINT) AS events,
       events / sum(events) OVER (PARTITION BY event_type) AS share
FROM c
