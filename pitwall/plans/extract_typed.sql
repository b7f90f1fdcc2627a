-- Every extract row with each column read as its type: \N and empty are null, ' is removed
-- before numeric reads, whole-number columns truncate toward zero, bad text is null.
SELECT
  "line_no" AS "line_no",
  TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif("resultId", '\N'), ''), '''', '') AS DECIMAL(38,18))) AS BIGINT) AS "resultId",
  TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif("raceId", '\N'), ''), '''', '') AS DECIMAL(38,18))) AS BIGINT) AS "raceId",
  TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif("driverId", '\N'), ''), '''', '') AS DECIMAL(38,18))) AS BIGINT) AS "driverId",
  TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif("constructorId", '\N'), ''), '''', '') AS DECIMAL(38,18))) AS BIGINT) AS "constructorId",
  TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif("grid", '\N'), ''), '''', '') AS DECIMAL(38,18))) AS INTEGER) AS "grid",
  nullif(nullif("positionText", '\N'), '') AS "positionText",
  CASE WHEN isfinite(TRY_CAST(replace(nullif(nullif("points", '\N'), ''), '''', '') AS DOUBLE)) THEN TRY_CAST(replace(nullif(nullif("points", '\N'), ''), '''', '') AS DOUBLE) END AS "points",
  TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif("laps", '\N'), ''), '''', '') AS DECIMAL(38,18))) AS INTEGER) AS "laps",
  TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif("milliseconds", '\N'), ''), '''', '') AS DECIMAL(38,18))) AS BIGINT) AS "milliseconds",
  TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif("fastestLap", '\N'), ''), '''', '') AS DECIMAL(38,18))) AS INTEGER) AS "fastestLap",
  TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif("rank", '\N'), ''), '''', '') AS DECIMAL(38,18))) AS INTEGER) AS "rank",
  nullif(nullif("fastestLapTime", '\N'), '') AS "fastestLapTime",
  CASE WHEN isfinite(TRY_CAST(replace(nullif(nullif("fastestLapSpeed", '\N'), ''), '''', '') AS DOUBLE)) THEN TRY_CAST(replace(nullif(nullif("fastestLapSpeed", '\N'), ''), '''', '') AS DOUBLE) END AS "fastestLapSpeed",
  TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif("statusId", '\N'), ''), '''', '') AS DECIMAL(38,18))) AS BIGINT) AS "statusId",
  TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif("year", '\N'), ''), '''', '') AS DECIMAL(38,18))) AS INTEGER) AS "year",
  TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif("round", '\N'), ''), '''', '') AS DECIMAL(38,18))) AS INTEGER) AS "round",
  TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif("circuitId", '\N'), ''), '''', '') AS DECIMAL(38,18))) AS BIGINT) AS "circuitId",
  nullif(nullif("name_x", '\N'), '') AS "name_x",
  CAST(try_strptime(nullif(nullif("date", '\N'), ''), '%Y-%m-%d') AS DATE) AS "date",
  nullif(nullif("time_races", '\N'), '') AS "time_races",
  CAST(try_strptime(nullif(nullif("fp1_date", '\N'), ''), '%Y-%m-%d') AS DATE) AS "fp1_date",
  nullif(nullif("fp1_time", '\N'), '') AS "fp1_time",
  CAST(try_strptime(nullif(nullif("fp2_date", '\N'), ''), '%Y-%m-%d') AS DATE) AS "fp2_date",
  nullif(nullif("fp2_time", '\N'), '') AS "fp2_time",
  CAST(try_strptime(nullif(nullif("fp3_date", '\N'), ''), '%Y-%m-%d') AS DATE) AS "fp3_date",
  nullif(nullif("fp3_time", '\N'), '') AS "fp3_time",
  CAST(try_strptime(nullif(nullif("quali_date", '\N'), ''), '%Y-%m-%d') AS DATE) AS "quali_date",
  nullif(nullif("quali_time", '\N'), '') AS "quali_time",
  CAST(try_strptime(nullif(nullif("sprint_date", '\N'), ''), '%Y-%m-%d') AS DATE) AS "sprint_date",
  nullif(nullif("sprint_time", '\N'), '') AS "sprint_time",
  nullif(nullif("name_y", '\N'), '') AS "name_y",
  nullif(nullif("location", '\N'), '') AS "location",
  nullif(nullif("country", '\N'), '') AS "country",
  CASE WHEN isfinite(TRY_CAST(replace(nullif(nullif("lat", '\N'), ''), '''', '') AS DOUBLE)) THEN TRY_CAST(replace(nullif(nullif("lat", '\N'), ''), '''', '') AS DOUBLE) END AS "lat",
  CASE WHEN isfinite(TRY_CAST(replace(nullif(nullif("lng", '\N'), ''), '''', '') AS DOUBLE)) THEN TRY_CAST(replace(nullif(nullif("lng", '\N'), ''), '''', '') AS DOUBLE) END AS "lng",
  TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif("alt", '\N'), ''), '''', '') AS DECIMAL(38,18))) AS INTEGER) AS "alt",
  nullif(nullif("forename", '\N'), '') AS "forename",
  nullif(nullif("surname", '\N'), '') AS "surname",
  CAST(try_strptime(nullif(nullif("dob", '\N'), ''), '%Y-%m-%d') AS DATE) AS "dob",
  nullif(nullif("nationality", '\N'), '') AS "nationality",
  nullif(nullif("name", '\N'), '') AS "name",
  nullif(nullif("nationality_constructors", '\N'), '') AS "nationality_constructors",
  nullif(nullif("status", '\N'), '') AS "status",
  TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif("lap", '\N'), ''), '''', '') AS DECIMAL(38,18))) AS INTEGER) AS "lap",
  TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif("milliseconds_laptimes", '\N'), ''), '''', '') AS DECIMAL(38,18))) AS BIGINT) AS "milliseconds_laptimes",
  nullif(nullif("time_laptimes", '\N'), '') AS "time_laptimes",
  TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif("stop", '\N'), ''), '''', '') AS DECIMAL(38,18))) AS INTEGER) AS "stop",
  TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif("milliseconds_pitstops", '\N'), ''), '''', '') AS DECIMAL(38,18))) AS BIGINT) AS "milliseconds_pitstops",
  TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif("driverStandingsId", '\N'), ''), '''', '') AS DECIMAL(38,18))) AS BIGINT) AS "driverStandingsId",
  CASE WHEN isfinite(TRY_CAST(replace(nullif(nullif("points_driverstandings", '\N'), ''), '''', '') AS DOUBLE)) THEN TRY_CAST(replace(nullif(nullif("points_driverstandings", '\N'), ''), '''', '') AS DOUBLE) END AS "points_driverstandings",
  TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif("position_driverstandings", '\N'), ''), '''', '') AS DECIMAL(38,18))) AS INTEGER) AS "position_driverstandings",
  TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif("wins", '\N'), ''), '''', '') AS DECIMAL(38,18))) AS INTEGER) AS "wins",
  TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif("constructorStandingsId", '\N'), ''), '''', '') AS DECIMAL(38,18))) AS BIGINT) AS "constructorStandingsId",
  CASE WHEN isfinite(TRY_CAST(replace(nullif(nullif("points_constructorstandings", '\N'), ''), '''', '') AS DOUBLE)) THEN TRY_CAST(replace(nullif(nullif("points_constructorstandings", '\N'), ''), '''', '') AS DOUBLE) END AS "points_constructorstandings",
  TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif("position_constructorstandings", '\N'), ''), '''', '') AS DECIMAL(38,18))) AS INTEGER) AS "position_constructorstandings",
  TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif("wins_constructorstandings", '\N'), ''), '''', '') AS DECIMAL(38,18))) AS INTEGER) AS "wins_constructorstandings"
FROM race_extract
