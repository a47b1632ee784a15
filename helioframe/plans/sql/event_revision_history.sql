-- Revision summary per identified event.
SELECT event_type, event_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT version_id) AS BIGINT) AS distinct_versions,
       min(version_id) AS min_version_id, max(version_id) AS max_version_id,
       min(submission_time) AS first_submission_time, max(submission_time) AS last_submission_time,
       CAST(count(DISTINCT class_type) AS BIGINT) AS distinct_classes,
       count(DISTINCT class_type) > 1 AS class_changed
FROM space_weather_events
WHERE event_id IS NOT NULL AND event_id <> ''
GROUP BY event_type, event_id
