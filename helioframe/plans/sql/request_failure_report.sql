-- Daily landed responses per source, endpoint and status.
WITH r AS (
  SELECT source_system, source_endpoint, ingested_at, response_status_code, response_body FROM raw_vector_responses
  UNION ALL
  SELECT source_system, source_endpoint, ingested_at, response_status_code, response_body FROM raw_event_responses)
SELECT source_system, source_endpoint, CAST(timezone('UTC', ingested_at) AS DATE) AS day,
       response_status_code, CAST(count(*) AS BIGINT) AS responses,
       CAST(count(*) FILTER (WHERE response_body IS NULL) AS BIGINT) AS null_bodies
FROM r GROUP BY ALL
