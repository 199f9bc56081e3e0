WITH occupants AS (
  SELECT accident_id, vehicle_id, severity, greatest(equipment_1, equipment_2, equipment_3) > 0 AS equipped
  FROM persons
  WHERE user_type IN (1, 2) AND severity BETWEEN 1 AND 4
    AND (greatest(equipment_1, equipment_2, equipment_3) > 0 OR (equipment_1 = 0 AND equipment_2 = 0 AND equipment_3 = 0))
),
degrees AS (SELECT unnest([2, 3, 4])::INTEGER AS min_severity),
strata AS (
  SELECT min_severity, count(*) FILTER (equipped) AS e, count(*) FILTER (NOT equipped) AS u,
    count(*) FILTER (equipped AND severity >= min_severity) AS a, count(*) FILTER (NOT equipped AND severity >= min_severity) AS b
  FROM occupants CROSS JOIN degrees GROUP BY min_severity, accident_id, vehicle_id
  HAVING e > 0 AND u > 0
)
SELECT min_severity, count(e)::BIGINT AS vehicles, coalesce(sum(e), 0)::BIGINT AS equipped, coalesce(sum(u), 0)::BIGINT AS unequipped,
  coalesce(sum(a), 0)::BIGINT AS equipped_harmed, coalesce(sum(b), 0)::BIGINT AS unequipped_harmed,
  sum(a * u / (e + u)) / nullif(sum(b * e / (e + u)), 0) AS risk_ratio
FROM degrees LEFT JOIN strata USING (min_severity) GROUP BY min_severity
