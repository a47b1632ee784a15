-- Landed rows whose stored hash differs from the SHA-256 of the body.
WITH r AS (
  SELECT 'raw_vector_responses' AS table_name, ingestion_run_id, source_endpoint, ingested_at, response_hash, response_body FROM raw_vector_responses
  UNION ALL
  SELECT 'raw_event_responses', ingestion_run_id, source_endpoint, ingested_at, response_hash, response_body FROM raw_event_responses)
SELECT table_name, ingestion_run_id, source_endpoint, ingested_at, response_hash,
       sha256(coalesce(response_body, '')) AS computed_hash
FROM r WHERE response_hash IS DISTINCT FROM sha256(coalesce(response_body, ''))
