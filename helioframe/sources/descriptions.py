"""What the layer tables and their columns mean, for the catalog."""

TABLE_COMMENTS = {
    "raw_vector_responses": "Landed ephemeris responses, one row per response",
    "raw_event_responses": "Landed space-weather event responses, one row per response",
    "state_vectors": "Typed state vectors parsed from landed ephemeris responses",
    "space_weather_events": "Typed space-weather events, latest copy per mission",
    "enriched_hours": "Observations with the space-weather events near them in time",
    "mission_timeline": "Enriched observations with elapsed hours, distance, speed and activity level",
    "serving_timeline": "Reporting copy of the mission timeline",
    "serving_events": "Reporting copy of the typed events",
    "daily_activity_summary": "Timeline figures per mission, day and activity level",
}

COLUMN_COMMENTS = {
    "ingestion_run_id": "Landing run that fetched the response",
    "source_system": "API that the response comes from",
    "source_endpoint": "Endpoint of the API; the event type for event responses",
    "event_type": "Event type: CME, FLR, GST, IPS or SEP",
    "request_url": "Requested URL",
    "request_params_json": "Request parameters as a JSON object",
    "response_status_code": "HTTP status of the response",
    "response_body": "Body as received",
    "response_hash": "SHA-256 of the body in lower-case hex",
    "ingested_at": "When the response was fetched",
    "ingested_date": "UTC date on which the response was fetched",
    "mission_name": "Mission that the row belongs to",
    "mission_start_date": "First day of the mission",
    "mission_end_date": "Last day of the mission, included",
    "source_ingestion_run_id": "Landing run of the response that the row was parsed from",
    "source_response_hash": "Body hash of the response that the row was parsed from",
    "target_body": "Observed body",
    "center": "Body at the origin of the coordinates",
    "observation_julian_date": "Observation time as a Julian date",
    "observation_timestamp_utc": "Observation time",
    "x_km": "Position along x in km",
    "y_km": "Position along y in km",
    "z_km": "Position along z in km",
    "vx_km_s": "Velocity along x in km/s",
    "vy_km_s": "Velocity along y in km/s",
    "vz_km_s": "Velocity along z in km/s",
    "bronze_ingested_at": "When the source response was fetched",
    "processed_at": "When the row was computed",
    "event_id": "Id of the event as its catalog gives it",
    "catalog": "Catalog that lists the event",
    "event_time": "Time of the event",
    "event_start_time": "When the event began",
    "event_peak_time": "When the event peaked",
    "event_end_time": "When the event ended",
    "submission_time": "When the event was reported",
    "version_id": "Revision number of the report",
    "location": "Where the event was observed",
    "source_location": "Solar coordinates of the event's source",
    "active_region_number": "Number of the solar active region",
    "class_type": "Flare class, a letter and a magnitude",
    "link": "Web page of the event",
    "instruments_json": "Observing instruments as JSON",
    "linked_events_json": "Related events as JSON",
    "sent_notifications_json": "Notifications sent for the event as JSON",
    "note": "Remarks of the reporter",
    "nearby_space_weather_event_count": "Events within the time window of the observation",
    "nearby_flare_event_count": "Flares within the time window",
    "nearby_ips_event_count": "Interplanetary shocks within the time window",
    "nearby_event_types_csv": "Types of the nearby events, sorted and comma-joined",
    "nearby_flare_classes_csv": "Flare classes of the nearby events, sorted and comma-joined",
    "has_nearby_m_class_flare": "Whether an M-class flare is nearby",
    "has_nearby_x_class_flare": "Whether an X-class flare is nearby",
    "join_window_hours": "Hours before and after the observation in which events count as nearby",
    "mission_elapsed_hours": "Whole hours since the first observation",
    "earth_moon_distance_km": "Distance from the centre in km",
    "moon_speed_km_s": "Speed relative to the centre in km/s",
    "space_weather_activity_level": "Activity level: none, low, moderate or high",
    "space_weather_activity_score": "Activity level as a number from 0 (none) to 3 (high)",
    "observation_date": "UTC date of the observation",
    "observation_hour_utc": "UTC hour of the observation",
    "event_date": "UTC date of the event",
    "event_hour_utc": "UTC hour of the event",
    "timeline_hours": "Timeline rows of the day at this level",
    "avg_earth_moon_distance_km": "Mean distance from the centre in km",
    "min_earth_moon_distance_km": "Least distance from the centre in km",
    "max_earth_moon_distance_km": "Greatest distance from the centre in km",
    "avg_moon_speed_km_s": "Mean speed relative to the centre in km/s",
    "max_space_weather_activity_score": "Highest activity score of the day at this level",
}
