-- Distinct events, flares and M/X flares in the trailing 24 hours of every hour.
WITH t AS (
  SELECT event_type, event_id,
         CASE WHEN event_id IS NULL THEN class_type END AS k_class,
         CASE WHEN event_id IS NULL THEN location END AS k_loc,
         CASE WHEN event_id IS NULL THEN source_location END AS k_src,
         event_time,
         bool_or(coalesce(starts_with(class_type, 'M') OR starts_with(class_type, 'X'), false)) AS mx
  FROM space_weather_events WHERE event_time IS NOT NULL GROUP BY ALL),
b AS (SELECT min(date_trunc('hour', timezone('UTC', event_time))) AS lo,
             max(date_trunc('hour', timezone('UTC', event_time))) AS hi FROM t),
h AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM b)
SELECT h.hour_start,
       CAST(count(t.event_time) AS BIGINT) AS events_24h,
       CAST(count(*) FILTER (WHERE t.event_type = 'FLR') AS BIGINT) AS flares_24h,
       CAST(count(*) FILTER (WHERE t.event_type = 'FLR' AND t.mx) AS BIGINT) AS m_or_x_flares_24h
FROM h LEFT JOIN t
  ON timezone('UTC', t.event_time) >= h.hour_start - INTERVAL 23 HOUR
 AND timezone('UTC', t.event_time) < h.hour_start + INTERVAL 1 HOUR
GROUP BY h.hour_start
