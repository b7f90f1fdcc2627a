-- Distinct drivers of the kept extract rows; forename is stored as name.
SELECT DISTINCT
  TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif(driverId, '\N'), ''), '''', '') AS DECIMAL(38,18))) AS BIGINT) AS driverId,
  nullif(nullif(forename, '\N'), '') AS name,
  nullif(nullif(surname, '\N'), '') AS surname,
  CAST(try_strptime(nullif(nullif(dob, '\N'), ''), '%Y-%m-%d') AS DATE) AS dob,
  nullif(nullif(nationality, '\N'), '') AS nationality
FROM race_extract
WHERE TRY_CAST(replace(milliseconds_pitstops, '''', '') AS DOUBLE) <= 999999
