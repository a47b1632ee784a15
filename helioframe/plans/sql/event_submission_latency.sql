-- Report delay per type over the chosen copy of every distinct event.
WITH k AS (
  SELECT *,
         CASE WHEN event_id IS NULL THEN event_time END AS k_time,
         CASE WHEN event_id IS NULL THEN class_type END AS k_class,
         CASE WHEN event_id IS NULL THEN location END AS k_loc,
         CASE WHEN event_id IS NULL THEN source_location END AS k_src
  FROM space_weather_events),
r AS (
  SELECT *, row_number() OVER (
           PARTITION BY event_type, event_id, k_time, k_class, k_loc, k_src
           ORDER BY bronze_ingested_at DESC, source_ingestion_run_id DESC, source_response_hash DESC,
                    version_id DESC NULLS LAST, class_type ASC NULLS FIRST,
                    location ASC NULLS FIRST, note ASC NULLS FIRST) AS rn
  FROM k),
d AS (
  SELECT event_type, (epoch_us(submission_time) - epoch_us(event_time)) / 3600000000.0 AS delay_hours
  FROM r WHERE rn = 1 AND event_time IS NOT NULL AND submission_time IS NOT NULL)
SELECT event_type, CAST(count(*) AS BIGINT) AS events, avg(delay_hours) AS mean_delay_hours,
       min(delay_hours) AS min_delay_hours, max(delay_hours) AS max_delay_hours
FROM d GROUP BY event_type
