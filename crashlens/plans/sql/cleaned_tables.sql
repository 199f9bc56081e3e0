-- Cleaned registry tables, current crash versions, the accident summary and
-- the details join, as common table expressions for DuckDB. Each reference
-- query appends its own SELECT after these definitions.
--
-- Code rule: strip surrounding blanks and double quotes; the whole value -1
-- becomes 0; anything else must be an optionally signed integer, else NULL.
stripped_crashes AS (
  SELECT accident_id, received_at,
    regexp_replace(day, '^[\s"]+|[\s"]+$', '', 'g') AS day,
    regexp_replace(month, '^[\s"]+|[\s"]+$', '', 'g') AS month,
    regexp_replace(year, '^[\s"]+|[\s"]+$', '', 'g') AS year,
    regexp_replace(light, '^[\s"]+|[\s"]+$', '', 'g') AS light,
    regexp_replace(agglomeration, '^[\s"]+|[\s"]+$', '', 'g') AS agglomeration,
    regexp_replace(intersection, '^[\s"]+|[\s"]+$', '', 'g') AS intersection,
    regexp_replace(weather, '^[\s"]+|[\s"]+$', '', 'g') AS weather,
    regexp_replace(collision_type, '^[\s"]+|[\s"]+$', '', 'g') AS collision_type,
    regexp_replace(time_of_day, '[\s"]', '', 'g') AS time_of_day
  FROM crashes
),
hour_heads AS (
  SELECT *,
    CASE WHEN contains(time_of_day, ':') OR contains(time_of_day, '.')
      THEN regexp_extract(time_of_day, '^([^:.]*)', 1)
      ELSE substr(time_of_day, 1, 2) END AS hour_head
  FROM stripped_crashes
),
typed_characteristics AS (
  SELECT accident_id,
    CASE WHEN day = '-1' THEN 0 WHEN regexp_full_match(day, '[+-]?[0-9]+') THEN TRY_CAST(day AS INTEGER) END AS day,
    CASE WHEN month = '-1' THEN 0 WHEN regexp_full_match(month, '[+-]?[0-9]+') THEN TRY_CAST(month AS INTEGER) END AS month,
    CASE WHEN year = '-1' THEN 0 WHEN regexp_full_match(year, '[+-]?[0-9]+') THEN TRY_CAST(year AS INTEGER) END AS year,
    CASE WHEN regexp_full_match(hour_head, '[+-]?[0-9]+') THEN TRY_CAST(hour_head AS INTEGER) END AS hour,
    CASE WHEN light = '-1' THEN 0 WHEN regexp_full_match(light, '[+-]?[0-9]+') THEN TRY_CAST(light AS INTEGER) END AS light,
    CASE WHEN agglomeration = '-1' THEN 0 WHEN regexp_full_match(agglomeration, '[+-]?[0-9]+') THEN TRY_CAST(agglomeration AS INTEGER) END AS agglomeration,
    CASE WHEN intersection = '-1' THEN 0 WHEN regexp_full_match(intersection, '[+-]?[0-9]+') THEN TRY_CAST(intersection AS INTEGER) END AS intersection,
    CASE WHEN weather = '-1' THEN 0 WHEN regexp_full_match(weather, '[+-]?[0-9]+') THEN TRY_CAST(weather AS INTEGER) END AS weather,
    CASE WHEN collision_type = '-1' THEN 0 WHEN regexp_full_match(collision_type, '[+-]?[0-9]+') THEN TRY_CAST(collision_type AS INTEGER) END AS collision_type,
    received_at
  FROM hour_heads
),
characteristics AS (
  SELECT * FROM typed_characteristics
  WHERE day IS NOT NULL AND month IS NOT NULL AND year IS NOT NULL AND hour IS NOT NULL AND light IS NOT NULL AND agglomeration IS NOT NULL AND intersection IS NOT NULL AND weather IS NOT NULL AND collision_type IS NOT NULL
),
stripped_places AS (
  SELECT accident_id, received_at,
    regexp_replace(road_category, '^[\s"]+|[\s"]+$', '', 'g') AS road_category,
    regexp_replace(traffic_regime, '^[\s"]+|[\s"]+$', '', 'g') AS traffic_regime,
    regexp_replace(translate(lane_count, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') AS lane_count,
    regexp_replace(translate(cycle_lane, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') AS cycle_lane,
    regexp_replace(translate(longitudinal_profile, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') AS longitudinal_profile,
    regexp_replace(translate(upstream_marker, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') AS upstream_marker,
    regexp_replace(translate(upstream_distance, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') AS upstream_distance,
    regexp_replace(translate(plan_layout, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') AS plan_layout,
    regexp_replace(translate(surface, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') AS surface,
    regexp_replace(translate(infrastructure, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') AS infrastructure,
    regexp_replace(translate(situation, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') AS situation,
    regexp_replace(translate(near_school, '()', ''), '^[\s"]+|[\s"]+$', '', 'g') AS near_school
  FROM crash_places
),
typed_places AS (
  SELECT accident_id,
    CASE WHEN road_category = '-1' THEN 0 WHEN regexp_full_match(road_category, '[+-]?[0-9]+') THEN TRY_CAST(road_category AS INTEGER) END AS road_category,
    CASE WHEN traffic_regime = '-1' THEN 0 WHEN regexp_full_match(traffic_regime, '[+-]?[0-9]+') THEN TRY_CAST(traffic_regime AS INTEGER) END AS traffic_regime,
    CASE WHEN lane_count = '-1' THEN 0 WHEN regexp_full_match(lane_count, '[+-]?[0-9]+') THEN TRY_CAST(lane_count AS INTEGER) END AS lane_count,
    CASE WHEN cycle_lane = '-1' THEN 0 WHEN regexp_full_match(cycle_lane, '[+-]?[0-9]+') THEN TRY_CAST(cycle_lane AS INTEGER) END AS cycle_lane,
    CASE WHEN longitudinal_profile = '-1' THEN 0 WHEN regexp_full_match(longitudinal_profile, '[+-]?[0-9]+') THEN TRY_CAST(longitudinal_profile AS INTEGER) END AS longitudinal_profile,
    CASE WHEN upstream_marker = '-1' THEN 0 WHEN regexp_full_match(upstream_marker, '[+-]?[0-9]+') THEN TRY_CAST(upstream_marker AS INTEGER) END AS upstream_marker,
    CASE WHEN upstream_distance = '-1' THEN 0 WHEN regexp_full_match(upstream_distance, '[+-]?[0-9]+') THEN TRY_CAST(upstream_distance AS INTEGER) END AS upstream_distance,
    CASE WHEN plan_layout = '-1' THEN 0 WHEN regexp_full_match(plan_layout, '[+-]?[0-9]+') THEN TRY_CAST(plan_layout AS INTEGER) END AS plan_layout,
    CASE WHEN surface = '-1' THEN 0 WHEN regexp_full_match(surface, '[+-]?[0-9]+') THEN TRY_CAST(surface AS INTEGER) END AS surface,
    CASE WHEN infrastructure = '-1' THEN 0 WHEN regexp_full_match(infrastructure, '[+-]?[0-9]+') THEN TRY_CAST(infrastructure AS INTEGER) END AS infrastructure,
    CASE WHEN situation = '-1' THEN 0 WHEN regexp_full_match(situation, '[+-]?[0-9]+') THEN TRY_CAST(situation AS INTEGER) END AS situation,
    CASE WHEN near_school = '-1' THEN 0 WHEN regexp_full_match(near_school, '[+-]?[0-9]+') THEN TRY_CAST(near_school AS INTEGER) END AS near_school,
    received_at
  FROM stripped_places
),
places AS (
  SELECT * FROM typed_places
  WHERE road_category IS NOT NULL AND traffic_regime IS NOT NULL AND lane_count IS NOT NULL AND cycle_lane IS NOT NULL AND longitudinal_profile IS NOT NULL AND upstream_marker IS NOT NULL AND upstream_distance IS NOT NULL AND plan_layout IS NOT NULL AND surface IS NOT NULL AND infrastructure IS NOT NULL AND situation IS NOT NULL AND near_school IS NOT NULL
),
stripped_persons AS (
  SELECT accident_id, received_at, replace(vehicle_id, '"', '') AS vehicle_id,
    regexp_replace(user_type, '^[\s"]+|[\s"]+$', '', 'g') AS user_type,
    regexp_replace(severity, '^[\s"]+|[\s"]+$', '', 'g') AS severity,
    regexp_replace(gender, '^[\s"]+|[\s"]+$', '', 'g') AS gender,
    regexp_replace(birth_year, '^[\s"]+|[\s"]+$', '', 'g') AS birth_year,
    regexp_replace(equipment_1, '^[\s"]+|[\s"]+$', '', 'g') AS equipment_1,
    regexp_replace(equipment_2, '^[\s"]+|[\s"]+$', '', 'g') AS equipment_2,
    regexp_replace(equipment_3, '^[\s"]+|[\s"]+$', '', 'g') AS equipment_3,
    regexp_replace(pedestrian_location, '^[\s"]+|[\s"]+$', '', 'g') AS pedestrian_location,
    regexp_replace(pedestrian_action, '^[\s"]+|[\s"]+$', '', 'g') AS pedestrian_action,
    regexp_replace(pedestrian_alone, '^[\s"]+|[\s"]+$', '', 'g') AS pedestrian_alone
  FROM road_users
),
typed_persons AS (
  SELECT accident_id, vehicle_id,
    CASE WHEN user_type = '-1' THEN 0 WHEN regexp_full_match(user_type, '[+-]?[0-9]+') THEN TRY_CAST(user_type AS INTEGER) END AS user_type,
    CASE WHEN severity = '-1' THEN 0 WHEN regexp_full_match(severity, '[+-]?[0-9]+') THEN TRY_CAST(severity AS INTEGER) END AS severity,
    CASE WHEN gender = '-1' THEN 0 WHEN regexp_full_match(gender, '[+-]?[0-9]+') THEN TRY_CAST(gender AS INTEGER) END AS gender,
    CASE WHEN birth_year = '-1' THEN 0 WHEN regexp_full_match(birth_year, '[+-]?[0-9]+') THEN TRY_CAST(birth_year AS INTEGER) END AS birth_year,
    CASE WHEN equipment_1 = '-1' THEN 0 WHEN regexp_full_match(equipment_1, '[+-]?[0-9]+') THEN TRY_CAST(equipment_1 AS INTEGER) END AS equipment_1,
    CASE WHEN equipment_2 = '-1' THEN 0 WHEN regexp_full_match(equipment_2, '[+-]?[0-9]+') THEN TRY_CAST(equipment_2 AS INTEGER) END AS equipment_2,
    CASE WHEN equipment_3 = '-1' THEN 0 WHEN regexp_full_match(equipment_3, '[+-]?[0-9]+') THEN TRY_CAST(equipment_3 AS INTEGER) END AS equipment_3,
    CASE WHEN pedestrian_location = '-1' THEN 0 WHEN regexp_full_match(pedestrian_location, '[+-]?[0-9]+') THEN TRY_CAST(pedestrian_location AS INTEGER) END AS pedestrian_location,
    CASE WHEN action_text = '-1' THEN 0 WHEN regexp_full_match(action_text, '[+-]?[0-9]+') THEN TRY_CAST(action_text AS INTEGER) END AS pedestrian_action,
    CASE WHEN pedestrian_alone = '-1' THEN 0 WHEN regexp_full_match(pedestrian_alone, '[+-]?[0-9]+') THEN TRY_CAST(pedestrian_alone AS INTEGER) END AS pedestrian_alone,
    received_at
  FROM (
    SELECT *, CASE pedestrian_action WHEN 'A' THEN '10' WHEN 'B' THEN '0' ELSE pedestrian_action END AS action_text
    FROM stripped_persons
  )
),
persons AS (
  SELECT accident_id, vehicle_id, user_type,
    CASE severity WHEN 2 THEN 4 WHEN 4 THEN 2 ELSE severity END AS severity,
    gender, birth_year, equipment_1, equipment_2, equipment_3,
    pedestrian_location, pedestrian_action, pedestrian_alone, received_at
  FROM typed_persons
  WHERE user_type IS NOT NULL AND severity IS NOT NULL AND gender IS NOT NULL AND birth_year IS NOT NULL AND equipment_1 IS NOT NULL AND equipment_2 IS NOT NULL AND equipment_3 IS NOT NULL AND pedestrian_location IS NOT NULL AND pedestrian_action IS NOT NULL AND pedestrian_alone IS NOT NULL
),
stripped_vehicles AS (
  SELECT accident_id, received_at, replace(vehicle_id, '"', '') AS vehicle_id,
    regexp_replace(vehicle_type, '^[\s"]+|[\s"]+$', '', 'g') AS vehicle_type,
    regexp_replace(fixed_obstacle, '^[\s"]+|[\s"]+$', '', 'g') AS fixed_obstacle,
    regexp_replace(movable_obstacle, '^[\s"]+|[\s"]+$', '', 'g') AS movable_obstacle,
    regexp_replace(impact_point, '^[\s"]+|[\s"]+$', '', 'g') AS impact_point,
    regexp_replace(maneuver, '^[\s"]+|[\s"]+$', '', 'g') AS maneuver,
    regexp_replace(motor, '^[\s"]+|[\s"]+$', '', 'g') AS motor
  FROM crash_vehicles
),
typed_vehicles AS (
  SELECT accident_id, vehicle_id,
    CASE WHEN vehicle_type = '-1' THEN 0 WHEN regexp_full_match(vehicle_type, '[+-]?[0-9]+') THEN TRY_CAST(vehicle_type AS INTEGER) END AS vehicle_type,
    CASE WHEN fixed_obstacle = '-1' THEN 0 WHEN regexp_full_match(fixed_obstacle, '[+-]?[0-9]+') THEN TRY_CAST(fixed_obstacle AS INTEGER) END AS fixed_obstacle,
    CASE WHEN movable_obstacle = '-1' THEN 0 WHEN regexp_full_match(movable_obstacle, '[+-]?[0-9]+') THEN TRY_CAST(movable_obstacle AS INTEGER) END AS movable_obstacle,
    CASE WHEN impact_point = '-1' THEN 0 WHEN regexp_full_match(impact_point, '[+-]?[0-9]+') THEN TRY_CAST(impact_point AS INTEGER) END AS impact_point,
    CASE WHEN maneuver = '-1' THEN 0 WHEN regexp_full_match(maneuver, '[+-]?[0-9]+') THEN TRY_CAST(maneuver AS INTEGER) END AS maneuver,
    CASE WHEN motor = '-1' THEN 0 WHEN regexp_full_match(motor, '[+-]?[0-9]+') THEN TRY_CAST(motor AS INTEGER) END AS motor,
    received_at
  FROM stripped_vehicles
),
vehicles AS (
  SELECT * FROM typed_vehicles
  WHERE vehicle_type IS NOT NULL AND fixed_obstacle IS NOT NULL AND movable_obstacle IS NOT NULL AND impact_point IS NOT NULL AND maneuver IS NOT NULL AND motor IS NOT NULL
),
raw_severity AS (
  SELECT accident_id, severity AS raw_severity FROM typed_persons WHERE severity IS NOT NULL
),
latest AS (
  SELECT * FROM characteristics
  QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY received_at DESC) = 1
),
summary AS (
  SELECT accident_id, count(*)::BIGINT AS person_count, max(severity)::INTEGER AS max_severity
  FROM persons GROUP BY accident_id
),
distinct_places AS (
  SELECT DISTINCT accident_id, road_category, traffic_regime, lane_count, cycle_lane,
    longitudinal_profile, upstream_marker, upstream_distance, plan_layout, surface,
    infrastructure, situation, near_school
  FROM places
),
distinct_vehicles AS (
  SELECT DISTINCT accident_id, vehicle_id, vehicle_type, fixed_obstacle, movable_obstacle,
    impact_point, maneuver, motor
  FROM vehicles
),
details AS (
  SELECT
    a.accident_id, a.day, a.month, a.year, a.hour, a.light, a.agglomeration, a.intersection,
    a.weather, a.collision_type, s.person_count, s.max_severity,
    p.road_category, p.traffic_regime, p.lane_count, p.cycle_lane, p.longitudinal_profile,
    p.upstream_marker, p.upstream_distance, p.plan_layout, p.surface, p.infrastructure,
    p.situation, p.near_school,
    u.vehicle_id, u.user_type, u.severity, u.gender, u.birth_year, u.equipment_1,
    u.equipment_2, u.equipment_3, u.pedestrian_location, u.pedestrian_action, u.pedestrian_alone,
    v.vehicle_type, v.fixed_obstacle, v.movable_obstacle, v.impact_point, v.maneuver, v.motor
  FROM latest a
  JOIN summary s ON s.accident_id = a.accident_id
  JOIN distinct_places p ON p.accident_id = a.accident_id
  JOIN persons u ON u.accident_id = a.accident_id
  JOIN distinct_vehicles v ON v.accident_id = u.accident_id AND v.vehicle_id = u.vehicle_id
)
