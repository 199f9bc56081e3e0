WITH known AS (
  SELECT DISTINCT accident_id, vehicle_id, regexp_replace(vehicle_id, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g') AS bare
  FROM vehicles
),
alone AS (SELECT accident_id, bare, min(vehicle_id) AS vehicle_id FROM known GROUP BY ALL HAVING count(*) = 1)
SELECT p.* EXCLUDE (bare), coalesce(e.vehicle_id, a.vehicle_id) AS matched_vehicle_id
FROM (
  SELECT *, regexp_replace(vehicle_id, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g') AS bare
  FROM persons
) p
LEFT JOIN known e ON e.accident_id = p.accident_id AND e.vehicle_id = p.vehicle_id
LEFT JOIN alone a ON a.accident_id = p.accident_id AND a.bare = p.bare
