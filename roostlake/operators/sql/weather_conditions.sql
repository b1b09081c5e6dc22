-- Outdoor temperature and RH fraction per landed response, else the 10.0 / 0.65 fallback.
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
