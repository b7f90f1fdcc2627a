-- Distinct constructors of the kept extract rows; nationality_constructors is stored as nationality.
SELECT DISTINCT
  TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif(constructorId, '\N'), ''), '''', '') AS DECIMAL(38,18))) AS BIGINT) AS constructorId,
  nullif(nullif(name, '\N'), '') AS name,
  nullif(nullif(nationality_constructors, '\N'), '') AS nationality
FROM race_extract
WHERE TRY_CAST(replace(milliseconds_pitstops, '''', '') AS DOUBLE) <= 999999
