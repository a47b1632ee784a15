-- Ephemeris responses of the batch whose body hash was never landed (first copy per hash).
WITH env AS (
  SELECT f.fetch_id, f.ingestion_run_id, f.source_system, f.source_endpoint, f.event_type,
         CASE WHEN regexp_matches(f.request_url, '[?&]api_key=[^&#]*&')
              THEN regexp_replace(f.request_url, '([?&])api_key=[^&#]*&', '\1')
              ELSE regexp_replace(f.request_url, '&api_key=[^&#]*|(\?)api_key=[^&#]*', '\1') END AS request_url,
         to_json(map_from_entries(list_sort(list_filter(f.request_params, lambda p: p.name <> 'api_key')))) AS request_params_json,
         f.response_status_code, f.response_body,
         sha256(coalesce(f.response_body, '')) AS response_hash,
         f.fetched_at AS ingested_at,
         CAST(timezone('UTC', f.fetched_at) AS DATE) AS ingested_date,
         coalesce(nullif(f.mission_name, ''), 'longbaseline_survey') AS mission_name
  FROM api_fetches f),
e AS (
  SELECT env.*, m.mission_start_date, m.mission_end_date
  FROM env LEFT JOIN missions m ON m.mission_name = env.mission_name)
,
c AS (
  SELECT *, row_number() OVER (PARTITION BY response_hash ORDER BY fetch_id) AS rn
  FROM e WHERE source_endpoint = 'horizons_vectors'
    AND response_hash NOT IN (SELECT response_hash FROM raw_vector_responses))
SELECT ingestion_run_id, source_system, source_endpoint, request_url, request_params_json,
       response_status_code, response_body, response_hash, ingested_at, ingested_date, mission_name,
       mission_start_date, mission_end_date
FROM c WHERE rn = 1
