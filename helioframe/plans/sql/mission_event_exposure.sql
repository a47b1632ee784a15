-- Per mission: distinct stored events by type, timed events and strongest flare class.
WITH k AS (
  SELECT mission_name, event_type, event_id,
         CASE WHEN event_id IS NULL THEN event_time END AS k_time,
         CASE WHEN event_id IS NULL THEN class_type END AS k_class,
         CASE WHEN event_id IS NULL THEN location END AS k_loc,
         CASE WHEN event_id IS NULL THEN source_location END AS k_src,
         event_time, class_type
  FROM space_weather_events),
d AS (
  SELECT mission_name, event_type, event_id, k_time, k_class, k_loc, k_src,
         bool_or(event_time IS NOT NULL) AS timed
  FROM k GROUP BY ALL),
f AS (
  SELECT mission_name, class_type,
         instr('ABCMX', upper(substr(class_type, 1, 1))) AS letter_rank,
         TRY_CAST(substr(class_type, 2) AS DOUBLE) AS magnitude
  FROM space_weather_events
  WHERE event_type = 'FLR' AND regexp_full_match(class_type, '[ABCMXabcmx]([0-9]+(\.[0-9]*)?|\.[0-9]+)')),
s AS (
  SELECT mission_name, class_type AS strongest_flare_class FROM (
    SELECT *, row_number() OVER (PARTITION BY mission_name ORDER BY letter_rank DESC, magnitude DESC, class_type) AS rn
    FROM f) WHERE rn = 1),
a AS (
  SELECT mission_name,
         count(*) FILTER (WHERE event_type = 'CME') AS cme_events,
         count(*) FILTER (WHERE event_type = 'FLR') AS flr_events,
         count(*) FILTER (WHERE event_type = 'GST') AS gst_events,
         count(*) FILTER (WHERE event_type = 'IPS') AS ips_events,
         count(*) FILTER (WHERE event_type = 'SEP') AS sep_events,
         count(*) FILTER (WHERE timed) AS timed_events
  FROM d GROUP BY mission_name)
SELECT m.mission_name,
       CAST(coalesce(a.cme_events, 0) AS BIGINT) AS cme_events,
       CAST(coalesce(a.flr_events, 0) AS BIGINT) AS flr_events,
       CAST(coalesce(a.gst_events, 0) AS BIGINT) AS gst_events,
       CAST(coalesce(a.ips_events, 0) AS BIGINT) AS ips_events,
       CAST(coalesce(a.sep_events, 0) AS BIGINT) AS sep_events,
       CAST(coalesce(a.timed_events, 0) AS BIGINT) AS timed_events,
       s.strongest_flare_class
FROM missions m LEFT JOIN a ON a.mission_name = m.mission_name
LEFT JOIN s ON s.mission_name = m.mission_name
