-- Per mission, the three enriched observations with the most nearby events.
SELECT * FROM (
  SELECT mission_name,
         CAST(row_number() OVER (PARTITION BY mission_name ORDER BY nearby_space_weather_event_count DESC,
              observation_timestamp_utc, target_body, center, nearby_event_types_csv,
              nearby_flare_classes_csv) AS INTEGER) AS rank,
         observation_timestamp_utc, target_body, center, nearby_space_weather_event_count,
         nearby_event_types_csv, nearby_flare_classes_csv
  FROM enriched_hours) WHERE rank <= 3
