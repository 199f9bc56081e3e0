WITH winner AS (
  SELECT accident_id, delivery_id FROM delivered_characteristics
  QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY delivered_at DESC, delivery_id DESC) = 1
),
merged_accidents AS (
  SELECT accident_id FROM latest WHERE accident_id NOT IN (SELECT accident_id FROM winner)
  UNION ALL
  SELECT accident_id FROM winner
),
merged_places AS (
  SELECT accident_id FROM distinct_places WHERE accident_id NOT IN (SELECT accident_id FROM winner)
  UNION ALL
  SELECT p.accident_id FROM delivered_places p JOIN winner w USING (accident_id, delivery_id)
),
merged_vehicles AS (
  SELECT accident_id FROM distinct_vehicles WHERE accident_id NOT IN (SELECT accident_id FROM winner)
  UNION ALL
  SELECT v.accident_id FROM delivered_vehicles v JOIN winner w USING (accident_id, delivery_id)
),
merged_persons AS (
  SELECT accident_id FROM persons WHERE accident_id NOT IN (SELECT accident_id FROM winner)
  UNION ALL
  SELECT u.accident_id FROM delivered_users u JOIN winner w USING (accident_id, delivery_id)
)
SELECT a.accident_id, w.delivery_id,
  (SELECT count(*) FROM merged_places p WHERE p.accident_id = a.accident_id)::BIGINT AS place_count,
  (SELECT count(*) FROM merged_vehicles v WHERE v.accident_id = a.accident_id)::BIGINT AS vehicle_count,
  (SELECT count(*) FROM merged_persons u WHERE u.accident_id = a.accident_id)::BIGINT AS person_count
FROM merged_accidents a LEFT JOIN winner w USING (accident_id)
