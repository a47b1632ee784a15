-- The twenty most recently landed event responses.
SELECT ingestion_run_id, source_system, source_endpoint, event_type, response_status_code,
       CAST(length(response_body) AS INTEGER) AS response_body_length, response_hash, ingested_at,
       ingested_date, mission_name
FROM raw_event_responses
ORDER BY ingested_at DESC, event_type ASC NULLS FIRST, response_hash, ingestion_run_id LIMIT 20
