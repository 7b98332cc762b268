-- levenshtein() counts bytes here, so an 'é' that came from 'É' is written as one byte.
WITH v AS (
  SELECT venue, order_count, replace(lower(replace(replace(replace(venue, '@', ''), ' ', ''), 'é', 'e')), 'é', '_') AS key
  FROM {venue_key_master_match} WHERE match_type = 'NONE'),
l AS (SELECT DISTINCT location_id, replace(lower(replace(replace(replace(location_name, '@', ''), ' ', ''), 'é', 'e')), 'é', '_') AS key FROM locations),
d AS (
  SELECT v.key, l.location_id, levenshtein(v.key, l.key) AS distance
  FROM (SELECT DISTINCT key FROM v) v JOIN l ON abs(length(v.key) - length(l.key)) <= 3
  WHERE levenshtein(v.key, l.key) <= 3),
best AS (
  SELECT key, distance, CASE WHEN count(DISTINCT location_id) = 1 THEN min(location_id) END AS location_id
  FROM d JOIN (SELECT key, min(distance) AS distance FROM d GROUP BY key) USING (key, distance) GROUP BY key, distance)
SELECT venue, order_count, CAST(distance AS INTEGER) AS distance, location_id FROM v LEFT JOIN best USING (key)
