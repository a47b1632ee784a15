-- Distinct flares per UTC day by class letter.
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
f AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS day,
         CASE WHEN regexp_full_match(class_type, '[ABCMXabcmx]([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN upper(substr(class_type, 1, 1)) END AS letter
  FROM r WHERE rn = 1 AND event_type = 'FLR' AND event_time IS NOT NULL)
SELECT day,
       CAST(count(*) FILTER (WHERE letter = 'B') AS BIGINT) AS b_flares,
       CAST(count(*) FILTER (WHERE letter = 'C') AS BIGINT) AS c_flares,
       CAST(count(*) FILTER (WHERE letter = 'M') AS BIGINT) AS m_flares,
       CAST(count(*) FILTER (WHERE letter = 'X') AS BIGINT) AS x_flares,
       CAST(count(*) FILTER (WHERE letter IS NULL OR letter = 'A') AS BIGINT) AS other_flares,
       CAST(count(*) AS BIGINT) AS all_flares
FROM f GROUP BY day
