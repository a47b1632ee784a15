-- Minutes per mission and UTC day with a flare in progress: days are cut at every start and end,
-- and each piece counts when any flare covers it.
WITH flares AS (
  SELECT *, rank() OVER (
    PARTITION BY mission_name, event_id, CASE WHEN event_id IS NULL THEN (event_time, class_type, location, source_location) END
    ORDER BY bronze_ingested_at DESC) AS place
  FROM space_weather_events WHERE event_type = 'FLR'),
spans AS (
  SELECT DISTINCT mission_name, event_start_time AS s, event_end_time AS e,
         coalesce(class_type LIKE 'M%' OR class_type LIKE 'X%', false) AS strong
  FROM flares WHERE place = 1 AND event_end_time > event_start_time),
days AS (
  SELECT mission_name, unnest(generate_series(date_trunc('day', s), e, INTERVAL 1 DAY)) AS d, s, e FROM spans),
points AS (
  SELECT mission_name, s AS p FROM spans UNION SELECT mission_name, e FROM spans
  UNION SELECT mission_name, d FROM days UNION SELECT mission_name, d + INTERVAL 1 DAY FROM days),
pieces AS (
  SELECT mission_name, p, lead(p) OVER (PARTITION BY mission_name ORDER BY p) AS q FROM points),
covered AS (
  SELECT mission_name, p, q, bool_or(strong) AS strong
  FROM pieces JOIN spans USING (mission_name) WHERE s <= p AND e >= q GROUP BY ALL)
SELECT mission_name, CAST(p AS DATE) AS flare_date,
       sum(epoch_us(q) - epoch_us(p)) / 6e7 AS flare_minutes,
       sum(CASE WHEN strong THEN epoch_us(q) - epoch_us(p) ELSE 0 END) / 6e7 AS strong_flare_minutes
FROM covered GROUP BY ALL
