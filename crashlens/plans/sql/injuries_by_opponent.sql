WITH typed AS (SELECT DISTINCT accident_id, vehicle_id, vehicle_type FROM vehicles),
occupants AS (
  SELECT row_number() OVER () AS person, accident_id, vehicle_id, severity FROM persons WHERE user_type <> 3
),
faced AS (
  SELECT DISTINCT p.person, p.severity, v.vehicle_type, o.vehicle_type AS opponent_type
  FROM occupants p JOIN typed v USING (accident_id, vehicle_id)
  LEFT JOIN typed o ON o.accident_id = p.accident_id AND o.vehicle_id <> p.vehicle_id
)
SELECT vehicle_type, opponent_type, count(*) AS persons, count(*) FILTER (severity = 4) AS killed, count(*) FILTER (severity = 3) AS hospitalised
FROM faced GROUP BY vehicle_type, opponent_type
