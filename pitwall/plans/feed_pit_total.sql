-- Total pit-stop milliseconds per by-round driver result: null when the race has no valid
-- pit-stop response with races, 0 for a driver without stops, else the sum over all stops.
WITH good AS (
  SELECT url, fetched_at, body,
         string_split(regexp_replace(regexp_extract(url, '/api/([^?#]*)', 1), '\.json$', ''), '/') AS seg,
         ends_with(regexp_extract(url, '/api/([^?#]*)', 1), '.json') AS is_json
  FROM api_responses
  WHERE contains(url, '/api/') AND status = 200
    AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.MRData') = 'OBJECT'
), latest AS (
  SELECT * FROM good
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, body DESC) = 1
), shaped AS (
  SELECT *,
    CASE
      WHEN NOT is_json THEN NULL
      WHEN len(seg) = 4 AND seg[2] = 'current' AND seg[3] = 'last' AND seg[4] = 'results' THEN 'last_results'
      WHEN len(seg) = 2 AND regexp_full_match(seg[2], '[0-9]+') THEN 'season'
      WHEN len(seg) = 3 AND regexp_full_match(seg[2], '[0-9]+') AND regexp_full_match(seg[3], '[0-9]+') THEN 'race'
      WHEN len(seg) = 3 AND regexp_full_match(seg[2], '[0-9]+') AND regexp_full_match(seg[3], '[A-Za-z]+') THEN seg[3]
      WHEN len(seg) = 4 AND regexp_full_match(seg[2], '[0-9]+') AND regexp_full_match(seg[3], '[0-9]+')
           AND regexp_full_match(seg[4], '[A-Za-z]+') THEN seg[4]
    END AS resource
  FROM latest
), scanned AS (
SELECT url, body,
  CASE WHEN resource IS NOT NULL THEN seg[1] END AS series,
  CASE WHEN resource IS NOT NULL AND resource <> 'last_results' THEN TRY_CAST(seg[2] AS INTEGER) END AS season,
  CASE WHEN resource = 'race' OR (len(seg) = 4 AND resource <> 'last_results') THEN TRY_CAST(seg[3] AS INTEGER) END AS round,
  resource
FROM shaped
), stops AS (
  SELECT series, season, round,
         unnest(CAST(json_extract(body, '$.MRData.RaceTable.Races[*].PitStops[*]') AS JSON[])) AS s
  FROM scanned
  WHERE resource = 'pitstops'
), flat AS (
  SELECT series, season, round,
    json_extract_string(s, '$.driverId') AS driverId,
    TRY_CAST(trunc(TRY_CAST(replace(json_extract_string(s, '$.stop'), '''', '') AS DECIMAL(38,18))) AS INTEGER) AS stop,
    TRY_CAST(trunc(TRY_CAST(replace(json_extract_string(s, '$.lap'), '''', '') AS DECIMAL(38,18))) AS INTEGER) AS lap,
    json_extract_string(s, '$.time') AS time,
    json_extract_string(s, '$.duration') AS duration
  FROM stops
), durations AS (
  SELECT series, season, round, driverId,
  CAST(trunc(CASE
    WHEN regexp_full_match(duration, '[0-9]+:[0-9]+(\.[0-9]+)?') THEN
      CAST(split_part(duration, ':', 1) AS DECIMAL(38,0)) * 60000
      + CAST(split_part(duration, ':', 2) AS DECIMAL(38,12)) * 1000
    WHEN regexp_full_match(duration, '[0-9]+(\.[0-9]+)?') THEN CAST(duration AS DECIMAL(38,12)) * 1000
  END) AS BIGINT) AS duration_ms
  FROM flat
), totals AS (
  SELECT series, season, round, driverId, sum(duration_ms) AS pit_sum
  FROM durations
  GROUP BY ALL
), pit_races AS (
  SELECT DISTINCT series, season, round
  FROM scanned
  WHERE resource = 'pitstops' AND round IS NOT NULL
    AND json_type(body, '$.MRData.RaceTable.Races') = 'ARRAY'
    AND json_array_length(body, '$.MRData.RaceTable.Races') > 0
), first_races AS (
  SELECT series, season, round, json_extract(body, '$.MRData.RaceTable.Races[0]') AS r
  FROM scanned
  WHERE resource = 'results' AND round IS NOT NULL
), result_items AS (
  SELECT series, season, round, unnest(CAST(json_extract(r, '$.Results[*]') AS JSON[])) AS res
  FROM first_races
  WHERE json_type(r, '$.Results') = 'ARRAY' AND json_array_length(r, '$.Results') > 0
), results AS (
  SELECT series, season, round, json_extract_string(res, '$.Driver.driverId') AS driverId
  FROM result_items
)
SELECT r.series, r.season, r.round, r.driverId,
  CASE WHEN p.round IS NULL THEN NULL ELSE CAST(coalesce(t.pit_sum, 0) AS BIGINT) END AS pit_total_ms
FROM results r
LEFT JOIN pit_races p USING (series, season, round)
LEFT JOIN totals t ON t.series = r.series AND t.season = r.season AND t.round = r.round AND t.driverId = r.driverId
