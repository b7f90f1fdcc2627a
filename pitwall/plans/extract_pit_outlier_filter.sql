-- Extract rows whose pit-stop duration reads as a number of at most 999999 ms.
SELECT line_no, resultId, raceId, driverId, lap, stop, milliseconds_pitstops
FROM race_extract
WHERE TRY_CAST(replace(milliseconds_pitstops, '''', '') AS DOUBLE) <= 999999
