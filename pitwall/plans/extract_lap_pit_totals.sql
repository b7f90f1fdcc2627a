-- Per race and driver: lap time over distinct (lap, ms) pairs, pit time over distinct durations.
WITH kept AS (
  SELECT * FROM race_extract
  WHERE TRY_CAST(replace(milliseconds_pitstops, '''', '') AS DOUBLE) <= 999999
), typed AS (
  SELECT
    TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif(raceId, '\N'), ''), '''', '') AS DECIMAL(38,18))) AS BIGINT) AS raceId,
    TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif(driverId, '\N'), ''), '''', '') AS DECIMAL(38,18))) AS BIGINT) AS driverId,
    TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif(lap, '\N'), ''), '''', '') AS DECIMAL(38,18))) AS INTEGER) AS lap,
    TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif(milliseconds_laptimes, '\N'), ''), '''', '') AS DECIMAL(38,18))) AS BIGINT) AS lap_ms,
    TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif(milliseconds_pitstops, '\N'), ''), '''', '') AS DECIMAL(38,18))) AS BIGINT) AS pit_ms
  FROM kept
), laps AS (
  SELECT raceId, driverId, CAST(coalesce(sum(lap_ms), 0) AS BIGINT) AS total_lap_ms
  FROM (SELECT DISTINCT raceId, driverId, lap, lap_ms FROM typed)
  GROUP BY ALL
), pits AS (
  SELECT raceId, driverId, CAST(sum(DISTINCT pit_ms) AS BIGINT) AS pit_total_ms
  FROM typed GROUP BY ALL
)
SELECT l.raceId, l.driverId, l.total_lap_ms, p.pit_total_ms
FROM laps l JOIN pits p
  ON l.raceId IS NOT DISTINCT FROM p.raceId AND l.driverId IS NOT DISTINCT FROM p.driverId
