-- One typed row per object of every successful event response.
WITH r AS (
  SELECT ingestion_run_id, response_hash, ingested_at, coalesce(event_type, source_endpoint) AS t,
         coalesce(nullif(mission_name, ''), 'longbaseline_survey') AS mission_name, response_body
  FROM raw_event_responses
  WHERE response_status_code = 200 AND json_valid(response_body) AND json_type(response_body) = 'ARRAY'),
o AS (SELECT *, unnest(range(CAST(json_array_length(response_body) AS BIGINT))) AS pos FROM r),
e AS (SELECT *, json_extract(response_body, '$[' || pos || ']') AS el FROM o),
f AS (
  SELECT ingestion_run_id AS source_ingestion_run_id, response_hash AS source_response_hash,
         CAST(pos AS INTEGER) AS array_position, t AS event_type,
         coalesce(nullif(json_extract_string(el, '$.' || lower(t) || 'ID'), ''), json_extract_string(el, '$.activityID')) AS event_id,
         json_extract_string(el, '$.catalog') AS catalog,
         TRY_CAST(CASE WHEN regexp_matches(trim(coalesce(nullif(json_extract_string(el, '$.eventTime'), ''), json_extract_string(el, '$.beginTime'))), '(Z|z|[+-][0-9]{2}:?[0-9]{2})$') THEN trim(coalesce(nullif(json_extract_string(el, '$.eventTime'), ''), json_extract_string(el, '$.beginTime'))) ELSE trim(coalesce(nullif(json_extract_string(el, '$.eventTime'), ''), json_extract_string(el, '$.beginTime'))) || 'Z' END AS TIMESTAMPTZ) AS event_time,
         TRY_CAST(CASE WHEN regexp_matches(trim(json_extract_string(el, '$.beginTime')), '(Z|z|[+-][0-9]{2}:?[0-9]{2})$') THEN trim(json_extract_string(el, '$.beginTime')) ELSE trim(json_extract_string(el, '$.beginTime')) || 'Z' END AS TIMESTAMPTZ) AS event_start_time,
         TRY_CAST(CASE WHEN regexp_matches(trim(json_extract_string(el, '$.peakTime')), '(Z|z|[+-][0-9]{2}:?[0-9]{2})$') THEN trim(json_extract_string(el, '$.peakTime')) ELSE trim(json_extract_string(el, '$.peakTime')) || 'Z' END AS TIMESTAMPTZ) AS event_peak_time,
         TRY_CAST(CASE WHEN regexp_matches(trim(json_extract_string(el, '$.endTime')), '(Z|z|[+-][0-9]{2}:?[0-9]{2})$') THEN trim(json_extract_string(el, '$.endTime')) ELSE trim(json_extract_string(el, '$.endTime')) || 'Z' END AS TIMESTAMPTZ) AS event_end_time,
         TRY_CAST(CASE WHEN regexp_matches(trim(json_extract_string(el, '$.submissionTime')), '(Z|z|[+-][0-9]{2}:?[0-9]{2})$') THEN trim(json_extract_string(el, '$.submissionTime')) ELSE trim(json_extract_string(el, '$.submissionTime')) || 'Z' END AS TIMESTAMPTZ) AS submission_time,
         TRY_CAST(json_extract(el, '$.versionId') AS INTEGER) AS version_id,
         json_extract_string(el, '$.location') AS location, json_extract_string(el, '$.sourceLocation') AS source_location,
         TRY_CAST(json_extract(el, '$.activeRegionNum') AS INTEGER) AS active_region_number,
         json_extract_string(el, '$.classType') AS class_type, json_extract_string(el, '$.link') AS link,
         CASE WHEN json_type(el, '$.instruments') IS NOT NULL AND json_type(el, '$.instruments') <> 'NULL' THEN CAST(json_extract(el, '$.instruments') AS VARCHAR) END AS instruments_json, CASE WHEN json_type(el, '$.linkedEvents') IS NOT NULL AND json_type(el, '$.linkedEvents') <> 'NULL' THEN CAST(json_extract(el, '$.linkedEvents') AS VARCHAR) END AS linked_events_json,
         CASE WHEN json_type(el, '$.sentNotifications') IS NOT NULL AND json_type(el, '$.sentNotifications') <> 'NULL' THEN CAST(json_extract(el, '$.sentNotifications') AS VARCHAR) END AS sent_notifications_json,
         json_extract_string(el, '$.note') AS note, mission_name, ingested_at AS bronze_ingested_at,
         current_timestamp AS processed_at
  FROM e WHERE json_type(el) = 'OBJECT')
SELECT * FROM f
