-- Kp readings of geomagnetic storms: latest value per storm and reading time, with copy counts.
WITH r AS (
  SELECT ingested_at, response_hash, response_body
  FROM raw_event_responses
  WHERE response_status_code = 200 AND coalesce(event_type, source_endpoint) = 'GST'
    AND json_valid(response_body) AND json_type(response_body) = 'ARRAY'),
o AS (SELECT *, unnest(range(CAST(json_array_length(response_body) AS BIGINT))) AS pos FROM r),
e AS (SELECT ingested_at, response_hash, pos, json_extract(response_body, '$[' || pos || ']') AS el FROM o),
ev AS (
  SELECT *, coalesce(nullif(json_extract_string(el, '$.gstID'), ''), json_extract_string(el, '$.activityID')) AS event_id
  FROM e WHERE json_type(el) = 'OBJECT' AND json_type(el, '$.allKpIndex') = 'ARRAY'),
k AS (SELECT *, unnest(range(CAST(json_array_length(el, '$.allKpIndex') AS BIGINT))) AS kpos FROM ev WHERE event_id IS NOT NULL),
rd AS (SELECT event_id, ingested_at, response_hash, pos, kpos,
              json_extract(el, '$.allKpIndex[' || kpos || ']') AS rr FROM k),
v AS (
  SELECT event_id, ingested_at, response_hash, pos, kpos,
         CAST(json_extract(rr, '$.kpIndex') AS DOUBLE) AS kp_index,
         json_extract_string(rr, '$.source') AS source,
         trim(json_extract_string(rr, '$.observedTime')) AS t
  FROM rd
  WHERE json_type(rr) = 'OBJECT' AND json_type(rr, '$.kpIndex') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND json_type(rr, '$.observedTime') = 'VARCHAR'),
w AS (
  SELECT *, TRY_CAST(CASE WHEN regexp_matches(t, '(Z|z|[+-][0-9]{2}:?[0-9]{2})$') THEN t ELSE t || 'Z' END
                     AS TIMESTAMPTZ) AS observed_time
  FROM v)
SELECT event_id, observed_time,
       max(struct_pack(a := ingested_at, b := response_hash, c := pos, d := kpos, kp := kp_index, s := source)).kp AS kp_index,
       max(struct_pack(a := ingested_at, b := response_hash, c := pos, d := kpos, kp := kp_index, s := source)).s AS source,
       CAST(count(*) AS BIGINT) AS copies
FROM w WHERE observed_time IS NOT NULL
GROUP BY event_id, observed_time
