WITH coded AS (
  SELECT severity, column_name, value FROM (SELECT * FROM details WHERE severity BETWEEN 1 AND 4)
  UNPIVOT (value FOR column_name IN (
    month, light, agglomeration, intersection, weather, collision_type, hour, road_category,
    traffic_regime, lane_count, cycle_lane, longitudinal_profile, plan_layout, user_type, pedestrian_location, pedestrian_action,
    pedestrian_alone, surface, infrastructure, situation, near_school, gender, birth_year, equipment_1,
    equipment_2, equipment_3, vehicle_type, fixed_obstacle, movable_obstacle, impact_point, maneuver, motor))
),
cells AS (SELECT column_name, value, severity, count(*) AS n FROM coded GROUP BY ALL),
by_value AS (SELECT column_name, value, sum(n)::DOUBLE AS r FROM cells GROUP BY ALL),
by_severity AS (SELECT column_name, severity, sum(n)::DOUBLE AS c FROM cells GROUP BY ALL),
total AS (SELECT count(*)::DOUBLE AS persons FROM details WHERE severity BETWEEN 1 AND 4),
sums AS (
  SELECT v.column_name, count(DISTINCT v.value) AS levels, persons,
    least(count(DISTINCT v.value), count(DISTINCT s.severity)) AS k,
    sum((coalesce(n, 0) - r * c / persons) ^ 2 / (r * c / persons)) AS chi_square
  FROM by_value v JOIN by_severity s USING (column_name) CROSS JOIN total
  LEFT JOIN cells x ON x.column_name = v.column_name AND x.value = v.value AND x.severity = s.severity
  GROUP BY v.column_name, persons
)
SELECT column_name, levels::BIGINT AS levels, chi_square,
  CASE WHEN k > 1 THEN sqrt(chi_square / (persons * (k - 1))) END AS cramers_v
FROM sums
