-- Per mission: distinct timed events and the longest gap between consecutive event times (earliest on ties).
WITH timed AS (SELECT * FROM space_weather_events WHERE event_time IS NOT NULL),
t AS (SELECT DISTINCT mission_name, event_time FROM timed),
g AS (
  SELECT mission_name, event_time AS gap_start,
         lead(event_time) OVER (PARTITION BY mission_name ORDER BY event_time) AS gap_end
  FROM t),
r AS (
  SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours,
         row_number() OVER (PARTITION BY mission_name ORDER BY epoch_us(gap_end) - epoch_us(gap_start) DESC, gap_start) AS rn
  FROM g WHERE gap_end IS NOT NULL),
e AS (
  SELECT DISTINCT mission_name, event_type, event_id,
         CASE WHEN event_id IS NULL THEN event_time END AS event_time,
         CASE WHEN event_id IS NULL THEN class_type END AS class_type,
         CASE WHEN event_id IS NULL THEN location END AS location,
         CASE WHEN event_id IS NULL THEN source_location END AS source_location
  FROM timed),
c AS (SELECT mission_name, count(*) AS n FROM e GROUP BY mission_name)
SELECT m.mission_name, CAST(coalesce(c.n, 0) AS BIGINT) AS timed_events, r.gap_start AS longest_gap_start,
       r.gap_end AS longest_gap_end, r.gap_hours AS longest_gap_hours
FROM missions m
LEFT JOIN c ON c.mission_name = m.mission_name
LEFT JOIN r ON r.mission_name = m.mission_name AND r.rn = 1
