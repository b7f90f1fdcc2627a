-- Distinct circuits of the kept extract rows; name_y is stored as name. A cell that is empty
-- or contains \N anywhere is null; alt is an int only when the text is a whole number.
WITH kept AS (
  SELECT
    replace(CASE WHEN circuitId <> '' AND NOT contains(circuitId, '\N') THEN circuitId END, '''', '') AS cid,
    CASE WHEN name_y <> '' AND NOT contains(name_y, '\N') THEN name_y END AS name,
    TRY_CAST(replace(CASE WHEN lat <> '' AND NOT contains(lat, '\N') THEN lat END, '''', '') AS DOUBLE) AS la,
    TRY_CAST(replace(CASE WHEN lng <> '' AND NOT contains(lng, '\N') THEN lng END, '''', '') AS DOUBLE) AS lo,
    TRY_CAST(replace(CASE WHEN alt <> '' AND NOT contains(alt, '\N') THEN alt END, '''', '') AS DECIMAL(38,18)) AS al
  FROM race_extract
  WHERE TRY_CAST(replace(milliseconds_pitstops, '''', '') AS DOUBLE) <= 999999
)
SELECT DISTINCT
  TRY_CAST(trunc(TRY_CAST(cid AS DECIMAL(38,18))) AS BIGINT) AS circuitId,
  name,
  CASE WHEN isfinite(la) THEN la END AS lat,
  CASE WHEN isfinite(lo) THEN lo END AS lng,
  CASE WHEN al = floor(al) THEN TRY_CAST(al AS INTEGER) END AS alt
FROM kept
