-- Per landed ephemeris response: validity, block, lines parsed and rejected, time span.
WITH raw AS (SELECT *, row_number() OVER () AS row_id FROM raw_vector_responses),
v AS (
  SELECT *,
         CASE WHEN NOT json_valid(response_body) THEN response_body
              WHEN json_type(response_body) <> 'OBJECT' THEN NULL
              WHEN json_type(response_body, '$.result') IS NULL THEN response_body
              WHEN json_type(response_body, '$.result') = 'VARCHAR' THEN json_extract_string(response_body, '$.result')
         END AS txt
  FROM raw
  WHERE response_status_code = 200 AND response_body IS NOT NULL
    AND contains(response_body, '$$SOE') AND NOT contains(response_body, 'INPUT ERROR')),
b AS (
  SELECT *,
         CASE WHEN strpos(txt, '$$SOE') > 0 AND strpos(txt, '$$EOE') > strpos(txt, '$$SOE')
              THEN substr(txt, strpos(txt, '$$SOE') + 5, strpos(txt, '$$EOE') - strpos(txt, '$$SOE') - 5)
              ELSE '' END AS block
  FROM v WHERE txt IS NOT NULL),
l AS (
  SELECT row_id, ingestion_run_id, response_hash, ingested_at,
         coalesce(nullif(mission_name, ''), 'longbaseline_survey') AS mission_name,
         CAST(generate_subscripts(parts, 1) AS INTEGER) AS line_number, unnest(parts) AS line_text
  FROM (SELECT *, string_split_regex(block, '\r\n|\r|\n') AS parts FROM b)),
p AS (
  SELECT *,
         regexp_full_match(line_text, '[ \t]*([0-9]+\.[0-9]+)[ \t]*,[ \t]*A\.D\.[ \t]*([0-9]{4}-[A-Za-z]{3}-[0-9]{2}[ \t]+[0-9:.]+)[ \t]*,[ \t]*([+-]?[0-9.]+E[+-][0-9]+)[ \t]*,[ \t]*([+-]?[0-9.]+E[+-][0-9]+)[ \t]*,[ \t]*([+-]?[0-9.]+E[+-][0-9]+)[ \t]*,[ \t]*([+-]?[0-9.]+E[+-][0-9]+)[ \t]*,[ \t]*([+-]?[0-9.]+E[+-][0-9]+)[ \t]*,[ \t]*([+-]?[0-9.]+E[+-][0-9]+)[ \t]*,?[ \t]*') AS line_form,
         regexp_extract(line_text, '^[ \t]*([0-9]+\.[0-9]+)[ \t]*,[ \t]*A\.D\.[ \t]*([0-9]{4}-[A-Za-z]{3}-[0-9]{2}[ \t]+[0-9:.]+)[ \t]*,[ \t]*([+-]?[0-9.]+E[+-][0-9]+)[ \t]*,[ \t]*([+-]?[0-9.]+E[+-][0-9]+)[ \t]*,[ \t]*([+-]?[0-9.]+E[+-][0-9]+)[ \t]*,[ \t]*([+-]?[0-9.]+E[+-][0-9]+)[ \t]*,[ \t]*([+-]?[0-9.]+E[+-][0-9]+)[ \t]*,[ \t]*([+-]?[0-9.]+E[+-][0-9]+)[ \t]*,?[ \t]*$',
                        ['jd', 'ts', 'x', 'y', 'z', 'vx', 'vy', 'vz']) AS g
  FROM l),
t AS (
  SELECT *,
         TRY_CAST(g.jd AS DOUBLE) AS jd, TRY_CAST(g.x AS DOUBLE) AS x, TRY_CAST(g.y AS DOUBLE) AS y,
         TRY_CAST(g.z AS DOUBLE) AS z, TRY_CAST(g.vx AS DOUBLE) AS vx, TRY_CAST(g.vy AS DOUBLE) AS vy,
         TRY_CAST(g.vz AS DOUBLE) AS vz,
         timezone('UTC', try_strptime(regexp_replace(g.ts, '\s+', ' ', 'g'), '%Y-%b-%d %H:%M:%S.%f')) AS ts
  FROM p),
ok AS (
  SELECT *, line_form AND jd IS NOT NULL AND ts IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
            AND z IS NOT NULL AND vx IS NOT NULL AND vy IS NOT NULL AND vz IS NOT NULL AS parsed
  FROM t)
,
agg AS (
  SELECT row_id, count(*) FILTER (WHERE parsed) AS rows_parsed,
         count(*) FILTER (WHERE NOT parsed AND trim(line_text, ' ') <> '') AS lines_rejected,
         min(ts) FILTER (WHERE parsed) AS first_observation, max(ts) FILTER (WHERE parsed) AS last_observation
  FROM ok GROUP BY row_id),
blk AS (SELECT row_id, block <> '' AS has_block FROM b)
SELECT r.ingestion_run_id, r.response_hash, r.mission_name, r.response_status_code,
       coalesce(r.response_status_code = 200 AND r.response_body IS NOT NULL
                AND contains(r.response_body, '$$SOE') AND NOT contains(r.response_body, 'INPUT ERROR'), false) AS valid,
       coalesce(blk.has_block, false) AS block_found,
       CAST(coalesce(agg.rows_parsed, 0) AS BIGINT) AS rows_parsed,
       CAST(coalesce(agg.lines_rejected, 0) AS BIGINT) AS lines_rejected,
       agg.first_observation, agg.last_observation
FROM raw r LEFT JOIN agg ON agg.row_id = r.row_id LEFT JOIN blk ON blk.row_id = r.row_id
