-- Bodies landed more than once for one endpoint.
WITH r AS (
  SELECT source_system, source_endpoint, response_hash, ingestion_run_id, ingested_at FROM raw_vector_responses
  UNION ALL
  SELECT source_system, source_endpoint, response_hash, ingestion_run_id, ingested_at FROM raw_event_responses)
SELECT source_system, source_endpoint, response_hash, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT ingestion_run_id) AS BIGINT) AS distinct_runs,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM r GROUP BY ALL HAVING count(*) > 1
