-- Distinct constructor standings of the kept extract rows. Points are a finite double; position
-- and wins are ints only when the text is a whole number.
WITH kept AS (
  SELECT
    replace(nullif(nullif(constructorStandingsId, '\N'), ''), '''', '') AS sid,
    replace(nullif(nullif(raceId, '\N'), ''), '''', '') AS rid,
    replace(nullif(nullif(constructorId, '\N'), ''), '''', '') AS eid,
    TRY_CAST(replace(nullif(nullif(points_constructorstandings, '\N'), ''), '''', '') AS DOUBLE) AS pts,
    TRY_CAST(replace(nullif(nullif(position_constructorstandings, '\N'), ''), '''', '') AS DECIMAL(38,18)) AS pos,
    TRY_CAST(replace(nullif(nullif(wins_constructorstandings, '\N'), ''), '''', '') AS DECIMAL(38,18)) AS won
  FROM race_extract
  WHERE TRY_CAST(replace(milliseconds_pitstops, '''', '') AS DOUBLE) <= 999999
)
SELECT DISTINCT
  TRY_CAST(trunc(TRY_CAST(sid AS DECIMAL(38,18))) AS BIGINT) AS constructorStandingId,
  TRY_CAST(trunc(TRY_CAST(rid AS DECIMAL(38,18))) AS BIGINT) AS raceId,
  TRY_CAST(trunc(TRY_CAST(eid AS DECIMAL(38,18))) AS BIGINT) AS constructorId,
  CASE WHEN isfinite(pts) THEN pts END AS points,
  CASE WHEN pos = floor(pos) THEN TRY_CAST(pos AS INTEGER) END AS position,
  CASE WHEN won = floor(won) THEN TRY_CAST(won AS INTEGER) END AS wins
FROM kept
