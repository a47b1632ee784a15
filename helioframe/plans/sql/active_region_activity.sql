-- Per active region: distinct flares and mass ejections, time span, strongest class.
WITH k AS (
  SELECT *,
         CASE WHEN event_id IS NULL THEN event_time END AS k_time,
         CASE WHEN event_id IS NULL THEN class_type END AS k_class,
         CASE WHEN event_id IS NULL THEN location END AS k_loc,
         CASE WHEN event_id IS NULL THEN source_location END AS k_src
  FROM space_weather_events),
r AS (
  SELECT *,
         row_number() OVER (
           PARTITION BY event_type, event_id, k_time, k_class, k_loc, k_src
           ORDER BY bronze_ingested_at DESC, source_ingestion_run_id DESC, source_response_hash DESC,
                    version_id DESC NULLS LAST, class_type ASC NULLS FIRST,
                    location ASC NULLS FIRST, note ASC NULLS FIRST) AS rn,
         count(DISTINCT mission_name) OVER (PARTITION BY event_type, event_id, k_time, k_class, k_loc, k_src) AS mission_count
  FROM k),
c AS (
  SELECT *,
         regexp_full_match(class_type, '[ABCMXabcmx]([0-9]+(\.[0-9]*)?|\.[0-9]+)') AS parses,
         instr('ABCMX', upper(substr(class_type, 1, 1))) AS letter_rank,
         TRY_CAST(substr(class_type, 2) AS DOUBLE) AS magnitude
  FROM r WHERE rn = 1)
SELECT active_region_number,
       CAST(count(*) FILTER (WHERE event_type = 'FLR') AS BIGINT) AS flares,
       CAST(count(*) FILTER (WHERE event_type = 'CME') AS BIGINT) AS cmes,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       arg_max(class_type, (letter_rank, magnitude, -rank_text)) FILTER (WHERE event_type = 'FLR' AND parses) AS strongest_flare_class
FROM (SELECT *, dense_rank() OVER (ORDER BY class_type) AS rank_text FROM c)
WHERE active_region_number IS NOT NULL
GROUP BY active_region_number
