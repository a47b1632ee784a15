-- The ten most recently landed ephemeris responses.
SELECT ingestion_run_id, source_system, source_endpoint, response_status_code,
       CAST(length(response_body) AS INTEGER) AS response_body_length, response_hash, ingested_at,
       ingested_date, mission_name
FROM raw_vector_responses
ORDER BY ingested_at DESC, response_hash, ingestion_run_id LIMIT 10
