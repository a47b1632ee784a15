-- Closest timed event of the same mission for every observed time of every body.
WITH o AS (SELECT DISTINCT mission_name, target_body, center, observation_timestamp_utc FROM state_vectors),
p AS (
  SELECT o.*, e.event_type, e.event_id, e.event_time, e.class_type,
         row_number() OVER (
           PARTITION BY o.mission_name, o.target_body, o.center, o.observation_timestamp_utc
           ORDER BY abs(epoch_us(e.event_time) - epoch_us(o.observation_timestamp_utc)), e.event_time,
                    e.event_type NULLS LAST, e.event_id NULLS LAST, e.class_type NULLS LAST) AS rn
  FROM o LEFT JOIN space_weather_events e
    ON e.mission_name = o.mission_name AND e.event_time IS NOT NULL)
SELECT mission_name, target_body, center, observation_timestamp_utc, event_type, event_id,
       event_time, class_type,
       CAST(trunc(abs(epoch_us(event_time) - epoch_us(observation_timestamp_utc)) / 1000000) AS BIGINT) AS gap_seconds
FROM p WHERE rn = 1
