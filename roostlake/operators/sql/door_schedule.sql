-- Sun times per site and every date from its first to last requested date: the day's parsed times,
-- else the latest earlier parsed times at the same wall-clock time, else 07:30 and 18:00; the door
-- opens 10 minutes before sunrise and closes 30 minutes after sunset.
WITH r AS (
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
), span AS (
  SELECT site_id, min(requested_date) AS lo, max(requested_date) AS hi FROM sun_payloads GROUP BY site_id
), d AS (
  SELECT site_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span
), j AS (
  SELECT d.site_id, d.date, r.requested_date AS src, r.sunrise AS rise, r.sunset AS sset
  FROM d ASOF LEFT JOIN r ON d.site_id = r.site_id AND d.date >= r.requested_date
), t AS (
  SELECT site_id, date,
         CASE WHEN src = date THEN rise WHEN src IS NOT NULL THEN date + CAST(rise AS TIME)
              ELSE date + TIME '07:30:00' END AS sunrise,
         CASE WHEN src = date THEN sset WHEN src IS NOT NULL THEN date + CAST(sset AS TIME)
              ELSE date + TIME '18:00:00' END AS sunset,
         CASE WHEN src = date THEN 'api' WHEN src IS NOT NULL THEN 'last_good' ELSE 'backup' END AS source
  FROM j
)
SELECT site_id, date, sunrise, sunset, sunrise - INTERVAL 10 MINUTE AS door_open,
       sunset + INTERVAL 30 MINUTE AS door_close, source
FROM t
