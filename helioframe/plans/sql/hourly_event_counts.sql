-- Distinct events per UTC hour and type.
SELECT date_trunc('hour', timezone('UTC', event_time)) AS hour_start, event_type,
       CAST(count(DISTINCT (event_id, CASE WHEN event_id IS NULL THEN event_time END,
                            CASE WHEN event_id IS NULL THEN class_type END,
                            CASE WHEN event_id IS NULL THEN location END,
                            CASE WHEN event_id IS NULL THEN source_location END)) AS BIGINT) AS events
FROM space_weather_events WHERE event_time IS NOT NULL
GROUP BY ALL
