-- One row per distinct event over all missions: latest copy and copy counts.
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
         count(DISTINCT mission_name) OVER (PARTITION BY event_type, event_id, k_time, k_class, k_loc, k_src) AS mission_count,
         count(*) OVER (PARTITION BY event_type, event_id, k_time, k_class, k_loc, k_src) AS copies,
         min(bronze_ingested_at) OVER (PARTITION BY event_type, event_id, k_time, k_class, k_loc, k_src) AS first_seen,
         max(bronze_ingested_at) OVER (PARTITION BY event_type, event_id, k_time, k_class, k_loc, k_src) AS last_seen
  FROM k)
SELECT event_type, event_id, event_time, class_type, location, source_location,
       active_region_number, version_id, note, CAST(mission_count AS BIGINT) AS mission_count,
       CAST(copies AS BIGINT) AS copies, first_seen, last_seen
FROM r WHERE rn = 1
