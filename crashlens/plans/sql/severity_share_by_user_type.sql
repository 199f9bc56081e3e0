SELECT user_type, equipped, severity, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY user_type, equipped) AS pct
FROM (
  SELECT user_type, severity,
    CASE WHEN greatest(equipment_1, equipment_2, equipment_3) > 0 THEN true
         WHEN equipment_1 = 0 AND equipment_2 = 0 AND equipment_3 = 0 THEN false END AS equipped
  FROM persons
)
WHERE equipped IS NOT NULL
GROUP BY user_type, equipped, severity
