-- Distinct (location, country) pairs numbered from 0 by first appearance in the file.
WITH pairs AS (
  SELECT nullif(nullif(location, '\N'), '') AS location,
         nullif(nullif(country, '\N'), '') AS country,
         min(line_no) AS first_line
  FROM race_extract
  WHERE TRY_CAST(replace(milliseconds_pitstops, '''', '') AS DOUBLE) <= 999999
  GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY first_line) - 1 AS BIGINT) AS locationId, location, country
FROM pairs
