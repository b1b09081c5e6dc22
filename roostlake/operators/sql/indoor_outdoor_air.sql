-- Absolute humidity in and out, indoor air density, and whether outdoor air can cool or dry.
WITH w AS (
  WITH p AS (
    SELECT site_id, fetched_at, http_status, body,
           CASE WHEN json_valid(trim(body)) AND json_type(trim(body)) = 'OBJECT' THEN trim(body) END AS doc
    FROM weather_payloads
  ), f AS (
    SELECT *, json_type(doc, '$.current.temperature_2m') AS tt, json_extract_string(doc, '$.current.temperature_2m') AS tv,
           json_type(doc, '$.current.relative_humidity_2m') AS ht, json_extract_string(doc, '$.current.relative_humidity_2m') AS hv
    FROM p
  ), u AS (
    SELECT *, coalesce(http_status BETWEEN 200 AND 299, false)
      AND coalesce((tt IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER', 'UINTEGER')
                    OR (tt = 'VARCHAR' AND regexp_full_match(tv, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))), false)
      AND coalesce((ht IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER', 'UINTEGER')
                    OR (ht = 'VARCHAR' AND regexp_full_match(hv, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))), false)
      AS usable
    FROM f
  )
  SELECT site_id, fetched_at,
         CASE WHEN usable THEN CAST(tv AS DOUBLE) ELSE 10.0 END AS t_amb,
         CASE WHEN usable THEN CAST(hv AS DOUBLE) / 100 ELSE 0.65 END AS rh_amb,
         NOT usable AS fallback
  FROM u
), v AS (
  SELECT id, site_id, ts, temperature_c AS t_in, humidity_pct / 100 AS rh FROM sensor_readings
  WHERE ts IS NOT NULL AND isfinite(temperature_c) AND isfinite(humidity_pct)
), c AS (
  SELECT v.*, w.t_amb, w.rh_amb,
         row_number() OVER (PARTITION BY v.id ORDER BY w.fetched_at DESC NULLS LAST, w.t_amb DESC, w.rh_amb DESC) AS rn
  FROM v LEFT JOIN w ON w.site_id = v.site_id AND w.fetched_at <= v.ts AND v.ts - w.fetched_at <= INTERVAL 1 HOUR
), a AS (
  SELECT id, t_in, rh, coalesce(t_amb, 10.0) AS t_out, coalesce(rh_amb, 0.65) AS rh_out FROM c WHERE rn = 1
), p AS (
  SELECT *, 0.61121 * exp((18.678 - t_in / 234.5) * t_in / (257.14 + t_in)) AS ps_in,
            0.61121 * exp((18.678 - t_out / 234.5) * t_out / (257.14 + t_out)) AS ps_out
  FROM a
), h AS (
  SELECT *, 0.622 * ps_in * rh / (101.325 - ps_in * rh) AS ah_in,
            0.622 * ps_out * rh_out / (101.325 - ps_out * rh_out) AS ah_out
  FROM p
)
SELECT id, ah_in, ah_out, 353 / (t_in + 273.15) AS rho, t_out < t_in + 1 AS can_cool,
       ah_out < ah_in + 0.001 AS can_dry
FROM h
