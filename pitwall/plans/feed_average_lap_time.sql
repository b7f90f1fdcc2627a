-- Average feed lap time per by-round driver result: null when the race has no laps page with
-- races, 0 when laps is 0 or null or the driver has no timings, else the sum of the driver's
-- lap milliseconds over laps, rounded to 3 decimals with ties to even (done exactly on integers).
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
), laps AS (
  SELECT series, season, round,
         unnest(CAST(json_extract(body, '$.MRData.RaceTable.Races[0].Laps[*]') AS JSON[])) AS l
  FROM scanned
  WHERE resource = 'laps'
), timings AS (
  SELECT series, season, round, json_extract_string(l, '$.number') AS number,
         unnest(CAST(json_extract(l, '$.Timings[*]') AS JSON[])) AS t
  FROM laps
), flat AS (
  SELECT series, season, round,
    TRY_CAST(trunc(TRY_CAST(replace(number, '''', '') AS DECIMAL(38,18))) AS INTEGER) AS lap,
    json_extract_string(t, '$.driverId') AS driverId,
    json_extract_string(t, '$.time') AS time
  FROM timings
), timed AS (
  SELECT series, season, round, driverId,
  CASE WHEN regexp_full_match(time, '([0-9]+:)?[0-9]+(\.[0-9]+)?') THEN
    CASE WHEN contains(time, ':') THEN TRY_CAST(split_part(time, ':', 1) AS BIGINT) ELSE 0 END * 60000
    + TRY_CAST(split_part(CASE WHEN contains(time, ':') THEN split_part(time, ':', 2) ELSE time END, '.', 1) AS BIGINT) * 1000
    + coalesce(TRY_CAST(nullif(split_part(time, '.', 2), '') AS BIGINT), 0)
  END AS lap_ms
  FROM flat
), totals AS (
  SELECT series, season, round, driverId, sum(lap_ms) AS lap_sum
  FROM timed
  GROUP BY ALL
), lap_races AS (
  SELECT DISTINCT series, season, round
  FROM scanned
  WHERE resource = 'laps' AND round IS NOT NULL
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
  SELECT series, season, round, json_extract_string(res, '$.Driver.driverId') AS driverId,
    TRY_CAST(trunc(TRY_CAST(replace(json_extract_string(res, '$.laps'), '''', '') AS DECIMAL(38,18))) AS INTEGER) AS laps
  FROM result_items
), joined AS (
  SELECT r.series, r.season, r.round, r.driverId, r.laps, p.round IS NOT NULL AS has_laps,
         CAST(t.lap_sum AS HUGEINT) * 1000 * sign(r.laps) AS n, abs(r.laps) AS d
  FROM results r
  LEFT JOIN lap_races p USING (series, season, round)
  LEFT JOIN totals t ON t.series = r.series AND t.season = r.season AND t.round = r.round AND t.driverId = r.driverId
), divided AS (
  SELECT *, CAST(floor(n / d) AS HUGEINT) AS q FROM joined
)
SELECT series, season, round, driverId, laps,
  CASE
    WHEN NOT has_laps THEN NULL
    WHEN coalesce(laps, 0) = 0 OR n IS NULL THEN 0.0
    ELSE CAST(q + CASE WHEN 2 * (n - q * d) > d OR (2 * (n - q * d) = d AND q % 2 <> 0) THEN 1 ELSE 0 END AS DOUBLE) / 1000
  END AS average_lap_ms
FROM divided
