SELECT DISTINCT station, issue FROM (
  SELECT station, 'missing_coordinates' AS issue FROM weather_stations WHERE latitude IS NULL OR longitude IS NULL
  UNION ALL
  SELECT station, 'outside_box' FROM weather_stations
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    AND NOT (latitude BETWEEN 55 AND 70 AND longitude BETWEEN 10 AND 25)
  UNION ALL
  SELECT station, 'inverted_period' FROM weather_stations WHERE readings_to IS NOT NULL AND readings_to < readings_from
  UNION ALL
  SELECT station, 'untrimmed_name' FROM weather_stations WHERE name <> regexp_replace(name, '^\s+|\s+$', '', 'g')
)
