-- One row per circuit of each season circuit list; lat and lng are finite doubles or null.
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
), circuits AS (
  SELECT series, season,
         unnest(CAST(json_extract(body, '$.MRData.CircuitTable.Circuits[*]') AS JSON[])) AS c
  FROM scanned
  WHERE resource = 'circuits' AND round IS NULL
), typed AS (
  SELECT series, season,
    json_extract_string(c, '$.circuitId') AS circuitId,
    json_extract_string(c, '$.circuitName') AS circuitName,
    TRY_CAST(json_extract_string(c, '$.Location.lat') AS DOUBLE) AS lat,
    TRY_CAST(json_extract_string(c, '$.Location.long') AS DOUBLE) AS lng,
    json_extract_string(c, '$.Location.locality') AS locality,
    json_extract_string(c, '$.Location.country') AS country
  FROM circuits
)
SELECT series, season, circuitId, circuitName,
  CASE WHEN isfinite(lat) THEN lat END AS lat,
  CASE WHEN isfinite(lng) THEN lng END AS lng,
  locality, country
FROM typed
