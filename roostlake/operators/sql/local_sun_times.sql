-- Sunrise and sunset per site and requested date as wall time in the row's zone; of several usable
-- responses for a date the latest fetch wins, ties the larger sunrise.
WITH p AS (
  SELECT site_id, requested_date, fetched_at, tz,
         CASE WHEN json_valid(trim(body)) AND json_type(trim(body)) = 'OBJECT' THEN trim(body) END AS doc
  FROM sun_payloads
), s AS (
  SELECT *, json_extract_string(doc, '$.results.sunrise') AS rise_txt,
            json_extract_string(doc, '$.results.sunset') AS set_txt,
            json_type(doc, '$.results.sunrise') AS rise_t, json_type(doc, '$.results.sunset') AS set_t
  FROM p
), u AS (
  SELECT site_id, requested_date, fetched_at, tz,
         timezone(tz, CAST(rise_txt AS TIMESTAMPTZ)) AS sunrise,
         timezone(tz, CAST(set_txt AS TIMESTAMPTZ)) AS sunset
  FROM s
  WHERE rise_t = 'VARCHAR' AND set_t = 'VARCHAR'
    AND regexp_full_match(rise_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})')
    AND regexp_full_match(set_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})')
)
SELECT site_id, requested_date, tz, sunrise, sunset FROM u
QUALIFY row_number() OVER (PARTITION BY site_id, requested_date ORDER BY fetched_at DESC, sunrise DESC) = 1
