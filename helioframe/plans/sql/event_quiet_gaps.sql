-- The twenty longest gaps between consecutive distinct event times.
WITH t AS (SELECT DISTINCT event_time FROM space_weather_events WHERE event_time IS NOT NULL),
g AS (SELECT event_time AS gap_start, lead(event_time) OVER (ORDER BY event_time) AS gap_end FROM t)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours
FROM g WHERE gap_end IS NOT NULL ORDER BY gap_hours DESC, gap_start LIMIT 20
