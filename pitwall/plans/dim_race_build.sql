-- Distinct races of the kept extract rows; name_x is stored as name and time_races as time.
SELECT DISTINCT
  TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif(raceId, '\N'), ''), '''', '') AS DECIMAL(38,18))) AS BIGINT) AS raceId,
  nullif(nullif(name_x, '\N'), '') AS name,
  TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif(round, '\N'), ''), '''', '') AS DECIMAL(38,18))) AS INTEGER) AS round,
  nullif(nullif(time_races, '\N'), '') AS time,
  CAST(try_strptime(nullif(nullif(date, '\N'), ''), '%Y-%m-%d') AS DATE) AS date
FROM race_extract
WHERE TRY_CAST(replace(milliseconds_pitstops, '''', '') AS DOUBLE) <= 999999
