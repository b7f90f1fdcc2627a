-- Race results fact: one row per result with location key, lap and pit totals.
WITH kept AS (
  SELECT * FROM race_extract
  WHERE TRY_CAST(replace(milliseconds_pitstops, '''', '') AS DOUBLE) <= 999999
), clean AS (
  SELECT line_no,
    TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif(resultId, '\N'), ''), '''', '') AS DECIMAL(38,18))) AS BIGINT) AS resultId,
    TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif(raceId, '\N'), ''), '''', '') AS DECIMAL(38,18))) AS BIGINT) AS raceId,
    TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif(driverId, '\N'), ''), '''', '') AS DECIMAL(38,18))) AS BIGINT) AS driverId,
    TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif(constructorId, '\N'), ''), '''', '') AS DECIMAL(38,18))) AS BIGINT) AS constructorId,
    TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif(circuitId, '\N'), ''), '''', '') AS DECIMAL(38,18))) AS BIGINT) AS circuitId,
    nullif(nullif(location, '\N'), '') AS location,
    nullif(nullif(country, '\N'), '') AS country,
    TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif(statusId, '\N'), ''), '''', '') AS DECIMAL(38,18))) AS BIGINT) AS statusId,
    TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif(grid, '\N'), ''), '''', '') AS DECIMAL(38,18))) AS INTEGER) AS startPosition,
    nullif(nullif(positionText, '\N'), '') AS endPosition,
    TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif("rank", '\N'), ''), '''', '') AS DECIMAL(38,18))) AS INTEGER) AS "rank",
    CAST(round(coalesce(TRY_CAST(replace(nullif(nullif(points, '\N'), ''), '''', '') AS DOUBLE), 0)) AS INTEGER) AS points,
    TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif(laps, '\N'), ''), '''', '') AS DECIMAL(38,18))) AS INTEGER) AS laps,
    TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif(milliseconds, '\N'), ''), '''', '') AS DECIMAL(38,18))) AS BIGINT) AS duration,
    TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif(fastestLap, '\N'), ''), '''', '') AS DECIMAL(38,18))) AS INTEGER) AS fastestLap,
    CASE WHEN regexp_full_match(fastestLapTime, '[0-9]+:[0-9]+(\.[0-9]+)?') THEN
      CAST(split_part(fastestLapTime, ':', 1) AS BIGINT) * 60000
      + CAST(split_part(split_part(fastestLapTime, ':', 2), '.', 1) AS BIGINT) * 1000
      + CAST(rpad(left(coalesce(nullif(split_part(split_part(fastestLapTime, ':', 2), '.', 2), ''), '0'), 3), 3, '0') AS BIGINT)
    END AS fastestLapTime,
    TRY_CAST(replace(nullif(nullif(fastestLapSpeed, '\N'), ''), '''', '') AS DOUBLE) AS fastestLapSpeed
  FROM kept
  WHERE nullif(nullif(milliseconds, '\N'), '') IS NOT NULL
    AND nullif(nullif(fastestLap, '\N'), '') IS NOT NULL
    AND nullif(nullif(fastestLapTime, '\N'), '') IS NOT NULL
    AND nullif(nullif(fastestLapSpeed, '\N'), '') IS NOT NULL
), results AS (
  SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY line_no) = 1
), locations AS (
  SELECT row_number() OVER (ORDER BY first_line) - 1 AS locationId, location, country
  FROM (SELECT nullif(nullif(location, '\N'), '') AS location,
               nullif(nullif(country, '\N'), '') AS country, min(line_no) AS first_line
        FROM kept GROUP BY ALL)
), typed AS (
  SELECT
    TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif(raceId, '\N'), ''), '''', '') AS DECIMAL(38,18))) AS BIGINT) AS raceId,
    TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif(driverId, '\N'), ''), '''', '') AS DECIMAL(38,18))) AS BIGINT) AS driverId,
    TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif(lap, '\N'), ''), '''', '') AS DECIMAL(38,18))) AS INTEGER) AS lap,
    TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif(milliseconds_laptimes, '\N'), ''), '''', '') AS DECIMAL(38,18))) AS BIGINT) AS lap_ms,
    TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif(milliseconds_pitstops, '\N'), ''), '''', '') AS DECIMAL(38,18))) AS BIGINT) AS pit_ms
  FROM kept
), laps AS (
  SELECT raceId, driverId, coalesce(sum(lap_ms), 0) AS total_lap_ms
  FROM (SELECT DISTINCT raceId, driverId, lap, lap_ms FROM typed) GROUP BY ALL
), pits AS (
  SELECT raceId, driverId, sum(DISTINCT pit_ms) AS pit_total_ms FROM typed GROUP BY ALL
)
SELECT r.resultId, r.raceId, r.driverId, r.constructorId, r.circuitId,
       CAST(loc.locationId AS BIGINT) AS locationId, r.statusId, r.startPosition, r.endPosition,
       r."rank", r.points, r.laps, r.duration, r.fastestLap, r.fastestLapTime, r.fastestLapSpeed,
       round_even(coalesce(l.total_lap_ms, 0) / nullif(r.laps, 0), 3) AS averageLapTime,
       CAST(p.pit_total_ms AS BIGINT) AS pitStopDurationTotal
FROM results r
LEFT JOIN laps l ON r.raceId IS NOT DISTINCT FROM l.raceId AND r.driverId IS NOT DISTINCT FROM l.driverId
LEFT JOIN pits p ON r.raceId IS NOT DISTINCT FROM p.raceId AND r.driverId IS NOT DISTINCT FROM p.driverId
LEFT JOIN locations loc ON r.location IS NOT DISTINCT FROM loc.location
                       AND r.country IS NOT DISTINCT FROM loc.country
