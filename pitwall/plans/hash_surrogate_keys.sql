-- The natural driver key as compact JSON and the first 15 hex digits of its SHA-256 as a bigint.
WITH keyed AS (
  SELECT driverId,
         CAST(to_json([name, surname, strftime(dob, '%Y-%m-%d'), nationality]) AS VARCHAR) AS key_text
  FROM wh_drivers
)
SELECT driverId, key_text, CAST('0x' || substr(sha256(key_text), 1, 15) AS BIGINT) AS hash_key
FROM keyed
