-- The raw event table with legacy NULL types and ingest dates filled.
SELECT ingestion_run_id, source_system, source_endpoint,
       coalesce(event_type, source_endpoint) AS event_type, request_url, request_params_json,
       response_status_code, response_body, response_hash, ingested_at,
       coalesce(ingested_date, CAST(timezone('UTC', ingested_at) AS DATE)) AS ingested_date,
       mission_name, mission_start_date, mission_end_date
FROM raw_event_responses
