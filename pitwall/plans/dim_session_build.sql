-- The five weekend sessions of each kept race as rows, numbered by type, then first line.
WITH kept AS (
  SELECT * FROM race_extract
  WHERE TRY_CAST(replace(milliseconds_pitstops, '''', '') AS DOUBLE) <= 999999
),
pairs AS (
  SELECT line_no, raceId, 0 AS type_rank, 'fp1' AS sessionType, fp1_date AS d, fp1_time AS t FROM kept
  UNION ALL SELECT line_no, raceId, 1, 'fp2', fp2_date, fp2_time FROM kept
  UNION ALL SELECT line_no, raceId, 2, 'fp3', fp3_date, fp3_time FROM kept
  UNION ALL SELECT line_no, raceId, 3, 'quali', quali_date, quali_time FROM kept
  UNION ALL SELECT line_no, raceId, 4, 'sprint', sprint_date, sprint_time FROM kept
),
typed AS (
  SELECT line_no, type_rank, sessionType,
    TRY_CAST(trunc(TRY_CAST(replace(nullif(nullif(raceId, '\N'), ''), '''', '') AS DECIMAL(38,18))) AS BIGINT) AS raceId,
    CAST(try_strptime(nullif(d, '\N'), '%Y-%m-%d') AS DATE) AS sessionDate,
    nullif(t, '\N') AS sessionTime
  FROM pairs
  WHERE d IS NOT NULL AND d <> '' AND t IS NOT NULL AND t <> ''
),
sessions AS (
  SELECT type_rank, raceId, sessionType, sessionDate, sessionTime, min(line_no) AS first_line
  FROM typed
  GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY type_rank, first_line) - 1 AS BIGINT) AS sessionId,
       raceId, sessionType, sessionDate, sessionTime
FROM sessions
