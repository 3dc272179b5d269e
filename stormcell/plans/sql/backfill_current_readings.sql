WITH c AS (
  SELECT source, line_no, line,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '^\s+|\s+$', '', 'g') AS s
  FROM obs_lines
), f AS (
  SELECT *, string_split(s, ';') AS f FROM c
), k AS (
  SELECT *, CASE
      WHEN s = '' THEN 'blank'
      WHEN len(f) <> 5 THEN 'field_count'
      WHEN NOT regexp_full_match(f[1], '[0-9]{5,6}') THEN 'bad_station'
      WHEN NOT (regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND try_strptime(f[2], '%Y-%m-%d') IS NOT NULL) THEN 'bad_date'
      WHEN NOT regexp_full_match(f[3], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN 'bad_time'
      WHEN NOT regexp_full_match(f[4], '-?[0-9]+\.[0-9]+') THEN 'bad_value'
    END AS reason
  FROM f
), up AS (
  SELECT CASE WHEN starts_with(source, 'temperature-readings') THEN 'temperature' ELSE 'precipitation' END AS feed,
         f[1] AS station, CAST(f[2] AS DATE) AS date, f[3] AS time, CAST(f[4] AS DOUBLE) AS value,
         CASE WHEN f[5] <> '' THEN f[5] END AS quality
  FROM k WHERE reason IS NULL
), obs AS (
  SELECT 'temperature' AS feed, * FROM temperature_obs UNION ALL SELECT 'precipitation', * FROM precipitation_obs
), own AS (
  SELECT * FROM obs WHERE time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY feed, station, date, time
                             ORDER BY loaded_at DESC, value DESC NULLS LAST, quality DESC NULLS LAST) = 1
), given AS (
  SELECT * FROM up
  QUALIFY row_number() OVER (PARTITION BY feed, station, date, time ORDER BY value DESC, quality DESC NULLS LAST) = 1
)
SELECT feed, station, date, time,
       CASE WHEN own.value IS NULL AND given.value IS NOT NULL THEN given.value ELSE own.value END AS value,
       CASE WHEN own.value IS NULL AND given.value IS NOT NULL THEN given.quality ELSE own.quality END AS quality,
       CASE WHEN own.value IS NULL AND given.value IS NOT NULL THEN 'uploaded' ELSE 'delivered' END AS origin
FROM own FULL JOIN given USING (feed, station, date, time)
