-- Distinct statuses of the kept extract rows.
SELECT DISTINCT
  TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif(statusId, '\N'), ''), '''', '') AS DECIMAL(38,18))) AS BIGINT) AS statusId,
  nullif(nullif(status, '\N'), '') AS status
FROM race_extract
WHERE TRY_CAST(replace(milliseconds_pitstops, '''', '') AS DOUBLE) <= 999999
