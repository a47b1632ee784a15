-- Six requests per mission: one ephemeris request and one per event type.
SELECT mission_name, 'nasa_jpl_horizons' AS source_system, 'horizons_vectors' AS source_endpoint,
       CAST(NULL AS VARCHAR) AS event_type,
       json_object('format', 'json', 'COMMAND', target_command, 'OBJ_DATA', 'YES', 'MAKE_EPHEM', 'YES',
                   'EPHEM_TYPE', 'VECTORS', 'CENTER', center_code,
                   'START_TIME', strftime(mission_start_date, '%Y-%m-%d'),
                   'STOP_TIME', strftime(mission_end_date, '%Y-%m-%d'),
                   'STEP_SIZE', CASE WHEN step_minutes = 60 THEN '''1 h''' ELSE '''' || step_minutes || ' m''' END,
                   'VEC_TABLE', '2', 'CSV_FORMAT', 'YES')::VARCHAR AS request_params_json
FROM missions
UNION ALL
SELECT mission_name, 'nasa_donki', t, t,
       json_object('startDate', strftime(mission_start_date, '%Y-%m-%d'),
                   'endDate', strftime(mission_end_date, '%Y-%m-%d'))::VARCHAR
FROM missions, (VALUES ('CME'), ('FLR'), ('GST'), ('IPS'), ('SEP')) AS types(t)
