-- Nearest and farthest centre distance of each tracked body, and when.
WITH v AS (
  SELECT mission_name, target_body, center, observation_timestamp_utc AS ts,
         sqrt(x_km * x_km + y_km * y_km + z_km * z_km) AS d,
         sqrt(vx_km_s * vx_km_s + vy_km_s * vy_km_s + vz_km_s * vz_km_s) AS s
  FROM state_vectors),
a AS (
  SELECT mission_name, target_body, center,
         min(struct_pack(d := d, t := ts, ns := -s)) AS lo,
         min(struct_pack(nd := -d, t := ts)) AS hi,
         count(*) AS n
  FROM v GROUP BY mission_name, target_body, center)
SELECT mission_name, target_body, center, lo.d AS min_distance_km, lo.t AS min_distance_at,
       -lo.ns AS speed_at_min_km_s, -hi.nd AS max_distance_km, hi.t AS max_distance_at,
       CAST(n AS BIGINT) AS observations
FROM a
