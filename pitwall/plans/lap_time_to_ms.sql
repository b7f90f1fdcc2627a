-- Lap and fastest-lap texts M:SS.fff to milliseconds; any other shape is null.
SELECT line_no,
  CASE WHEN regexp_full_match(time_laptimes, '[0-9]+:[0-9]+(\.[0-9]+)?') THEN
    CAST(split_part(time_laptimes, ':', 1) AS BIGINT) * 60000
    + CAST(split_part(split_part(time_laptimes, ':', 2), '.', 1) AS BIGINT) * 1000
    + CAST(rpad(left(coalesce(nullif(split_part(split_part(time_laptimes, ':', 2), '.', 2), ''), '0'), 3), 3, '0') AS BIGINT)
  END AS lap_ms,
  CASE WHEN regexp_full_match(fastestLapTime, '[0-9]+:[0-9]+(\.[0-9]+)?') THEN
    CAST(split_part(fastestLapTime, ':', 1) AS BIGINT) * 60000
    + CAST(split_part(split_part(fastestLapTime, ':', 2), '.', 1) AS BIGINT) * 1000
    + CAST(rpad(left(coalesce(nullif(split_part(split_part(fastestLapTime, ':', 2), '.', 2), ''), '0'), 3), 3, '0') AS BIGINT)
  END AS fastest_lap_ms
FROM race_extract
