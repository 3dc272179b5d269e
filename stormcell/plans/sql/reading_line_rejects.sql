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
)
SELECT source, line_no, line, reason FROM k WHERE reason IS NOT NULL
