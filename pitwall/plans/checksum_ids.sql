-- Code-point checksum of each driver's natural-key seed, mod 1000, with collisions flagged.
WITH seeded AS (
  SELECT driverId,
         concat_ws('_', coalesce(name, 'None'), coalesce(surname, 'None'),
                   coalesce(CAST(dob AS VARCHAR), 'None'), coalesce(nationality, 'None')) AS seed
  FROM wh_drivers
), summed AS (
  SELECT driverId, seed,
         CAST(list_sum(list_transform(string_split(seed, ''), lambda c: unicode(c))) % 1000 AS INTEGER) AS checksum_id
  FROM seeded
)
SELECT driverId, seed, checksum_id,
       count(*) OVER (PARTITION BY checksum_id) > 1
       OR checksum_id IN (SELECT driverId FROM wh_drivers) AS collides
FROM summed
