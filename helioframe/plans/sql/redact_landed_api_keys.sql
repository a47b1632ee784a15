-- The raw event table with stored API keys removed.
SELECT ingestion_run_id, source_system, source_endpoint, event_type,
       CASE WHEN regexp_matches(request_url, '[?&]api_key=[^&#]*&')
            THEN regexp_replace(request_url, '([?&])api_key=[^&#]*&', '\1')
            ELSE regexp_replace(request_url, '&api_key=[^&#]*|(\?)api_key=[^&#]*', '\1') END AS request_url,
       to_json(map_from_entries(list_sort(list_filter(
           map_entries(CAST(CAST(request_params_json AS JSON) AS MAP(VARCHAR, VARCHAR))), lambda p: p.key <> 'api_key')))) AS request_params_json,
       response_status_code, response_body, response_hash, ingested_at, ingested_date, mission_name,
       mission_start_date, mission_end_date
FROM raw_event_responses
