-- Delivered CSV lines split into fields and cleaned by position, as common
-- table expressions for DuckDB; valid rows only, header lines skipped.
delivered_fields AS (
  SELECT line_id, delivery_id, delivered_at, file_kind, line_no,
    list_transform(
      regexp_extract_all(',' || line, ',("(?:[^"]|"")*(?:"|$)[^,]*|[^,]*)', 1),
      lambda f: CASE WHEN starts_with(f, '"')
        THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)"?(.*)$', 1), '""', '"')
             || regexp_extract(f, '^"((?:[^"]|"")*)"?(.*)$', 2)
        ELSE f END) AS fields
  FROM delivery_lines
),
delivered_characteristics_text AS (
  SELECT line_id, delivery_id, delivered_at, line_no, len(fields) AS n_fields,
    regexp_replace(fields[1], '^[\s"]+|[\s"]+$', '', 'g') AS first_field,
    regexp_replace(nullif(fields[1], ''), '^[\s"]+|[\s"]+$', '', 'g') AS id_text,
    regexp_replace(nullif(fields[2], ''), '^[\s"]+|[\s"]+$', '', 'g') AS day,
    regexp_replace(nullif(fields[3], ''), '^[\s"]+|[\s"]+$', '', 'g') AS month,
    regexp_replace(nullif(fields[4], ''), '^[\s"]+|[\s"]+$', '', 'g') AS year,
    regexp_replace(nullif(fields[6], ''), '^[\s"]+|[\s"]+$', '', 'g') AS light,
    regexp_replace(nullif(fields[9], ''), '^[\s"]+|[\s"]+$', '', 'g') AS agglomeration,
    regexp_replace(nullif(fields[10], ''), '^[\s"]+|[\s"]+$', '', 'g') AS intersection,
    regexp_replace(nullif(fields[11], ''), '^[\s"]+|[\s"]+$', '', 'g') AS weather,
    regexp_replace(nullif(fields[12], ''), '^[\s"]+|[\s"]+$', '', 'g') AS collision_type,
    regexp_replace(nullif(fields[5], ''), '[\s"]', '', 'g') AS time_of_day
  FROM delivered_fields WHERE file_kind = 'characteristics'
),
delivered_characteristics AS (
  SELECT line_id, delivery_id, delivered_at, line_no, accident_id, day, month, year,
    CASE WHEN regexp_full_match(hour_head, '[+-]?[0-9]+') THEN TRY_CAST(hour_head AS INTEGER) END AS hour,
    light, agglomeration, intersection, weather, collision_type
  FROM (
    SELECT line_id, delivery_id, delivered_at, line_no,
      CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+') THEN TRY_CAST(id_text AS BIGINT) END AS accident_id,
      CASE WHEN day = '-1' THEN 0 WHEN regexp_full_match(day, '[+-]?[0-9]+') THEN TRY_CAST(day AS INTEGER) END AS day,
    CASE WHEN month = '-1' THEN 0 WHEN regexp_full_match(month, '[+-]?[0-9]+') THEN TRY_CAST(month AS INTEGER) END AS month,
    CASE WHEN year = '-1' THEN 0 WHEN regexp_full_match(year, '[+-]?[0-9]+') THEN TRY_CAST(year AS INTEGER) END AS year,
    CASE WHEN light = '-1' THEN 0 WHEN regexp_full_match(light, '[+-]?[0-9]+') THEN TRY_CAST(light AS INTEGER) END AS light,
    CASE WHEN agglomeration = '-1' THEN 0 WHEN regexp_full_match(agglomeration, '[+-]?[0-9]+') THEN TRY_CAST(agglomeration AS INTEGER) END AS agglomeration,
    CASE WHEN intersection = '-1' THEN 0 WHEN regexp_full_match(intersection, '[+-]?[0-9]+') THEN TRY_CAST(intersection AS INTEGER) END AS intersection,
    CASE WHEN weather = '-1' THEN 0 WHEN regexp_full_match(weather, '[+-]?[0-9]+') THEN TRY_CAST(weather AS INTEGER) END AS weather,
    CASE WHEN collision_type = '-1' THEN 0 WHEN regexp_full_match(collision_type, '[+-]?[0-9]+') THEN TRY_CAST(collision_type AS INTEGER) END AS collision_type,
      CASE WHEN contains(time_of_day, ':') OR contains(time_of_day, '.')
        THEN regexp_extract(time_of_day, '^([^:.]*)', 1) ELSE substr(time_of_day, 1, 2) END AS hour_head
    FROM delivered_characteristics_text
    WHERE first_field IS DISTINCT FROM 'Num_Acc' AND n_fields >= 12
  )
  WHERE accident_id IS NOT NULL AND day IS NOT NULL AND month IS NOT NULL AND year IS NOT NULL AND light IS NOT NULL AND agglomeration IS NOT NULL AND intersection IS NOT NULL AND weather IS NOT NULL AND collision_type IS NOT NULL
    AND regexp_full_match(hour_head, '[+-]?[0-9]+') AND TRY_CAST(hour_head AS INTEGER) IS NOT NULL
),
delivered_places AS (
  SELECT * FROM (
    SELECT line_id, delivery_id, delivered_at, line_no,
      CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+') THEN TRY_CAST(id_text AS BIGINT) END AS accident_id,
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
    CASE WHEN near_school = '-1' THEN 0 WHEN regexp_full_match(near_school, '[+-]?[0-9]+') THEN TRY_CAST(near_school AS INTEGER) END AS near_school
    FROM (
      SELECT line_id, delivery_id, delivered_at, line_no, len(fields) AS n_fields,
    regexp_replace(fields[1], '^[\s"]+|[\s"]+$', '', 'g') AS first_field,
    regexp_replace(nullif(fields[1], ''), '^[\s"]+|[\s"]+$', '', 'g') AS id_text,
        regexp_replace(nullif(fields[2], ''), '^[\s"]+|[\s"]+$', '', 'g') AS road_category,
    regexp_replace(nullif(fields[6], ''), '^[\s"]+|[\s"]+$', '', 'g') AS traffic_regime,
    regexp_replace(translate(nullif(fields[7], ''), '()', ''), '^[\s"]+|[\s"]+$', '', 'g') AS lane_count,
    regexp_replace(translate(nullif(fields[8], ''), '()', ''), '^[\s"]+|[\s"]+$', '', 'g') AS cycle_lane,
    regexp_replace(translate(nullif(fields[9], ''), '()', ''), '^[\s"]+|[\s"]+$', '', 'g') AS longitudinal_profile,
    regexp_replace(translate(nullif(fields[10], ''), '()', ''), '^[\s"]+|[\s"]+$', '', 'g') AS upstream_marker,
    regexp_replace(translate(nullif(fields[11], ''), '()', ''), '^[\s"]+|[\s"]+$', '', 'g') AS upstream_distance,
    regexp_replace(translate(nullif(fields[12], ''), '()', ''), '^[\s"]+|[\s"]+$', '', 'g') AS plan_layout,
    regexp_replace(translate(nullif(fields[15], ''), '()', ''), '^[\s"]+|[\s"]+$', '', 'g') AS surface,
    regexp_replace(translate(nullif(fields[16], ''), '()', ''), '^[\s"]+|[\s"]+$', '', 'g') AS infrastructure,
    regexp_replace(translate(nullif(fields[17], ''), '()', ''), '^[\s"]+|[\s"]+$', '', 'g') AS situation,
    regexp_replace(translate(nullif(fields[18], ''), '()', ''), '^[\s"]+|[\s"]+$', '', 'g') AS near_school
      FROM delivered_fields WHERE file_kind = 'places'
    )
    WHERE first_field IS DISTINCT FROM 'Num_Acc' AND n_fields >= 18
  )
  WHERE accident_id IS NOT NULL AND road_category IS NOT NULL AND traffic_regime IS NOT NULL AND lane_count IS NOT NULL AND cycle_lane IS NOT NULL AND longitudinal_profile IS NOT NULL AND upstream_marker IS NOT NULL AND upstream_distance IS NOT NULL AND plan_layout IS NOT NULL AND surface IS NOT NULL AND infrastructure IS NOT NULL AND situation IS NOT NULL AND near_school IS NOT NULL
),
delivered_users AS (
  SELECT line_id, delivery_id, delivered_at, line_no, accident_id, vehicle_id, user_type,
    CASE severity WHEN 2 THEN 4 WHEN 4 THEN 2 ELSE severity END AS severity,
    gender, birth_year, equipment_1, equipment_2, equipment_3, pedestrian_location,
    pedestrian_action, pedestrian_alone
  FROM (
    SELECT line_id, delivery_id, delivered_at, line_no, vehicle_id,
      CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+') THEN TRY_CAST(id_text AS BIGINT) END AS accident_id,
      CASE WHEN user_type = '-1' THEN 0 WHEN regexp_full_match(user_type, '[+-]?[0-9]+') THEN TRY_CAST(user_type AS INTEGER) END AS user_type,
    CASE WHEN severity = '-1' THEN 0 WHEN regexp_full_match(severity, '[+-]?[0-9]+') THEN TRY_CAST(severity AS INTEGER) END AS severity,
    CASE WHEN gender = '-1' THEN 0 WHEN regexp_full_match(gender, '[+-]?[0-9]+') THEN TRY_CAST(gender AS INTEGER) END AS gender,
    CASE WHEN birth_year = '-1' THEN 0 WHEN regexp_full_match(birth_year, '[+-]?[0-9]+') THEN TRY_CAST(birth_year AS INTEGER) END AS birth_year,
    CASE WHEN equipment_1 = '-1' THEN 0 WHEN regexp_full_match(equipment_1, '[+-]?[0-9]+') THEN TRY_CAST(equipment_1 AS INTEGER) END AS equipment_1,
    CASE WHEN equipment_2 = '-1' THEN 0 WHEN regexp_full_match(equipment_2, '[+-]?[0-9]+') THEN TRY_CAST(equipment_2 AS INTEGER) END AS equipment_2,
    CASE WHEN equipment_3 = '-1' THEN 0 WHEN regexp_full_match(equipment_3, '[+-]?[0-9]+') THEN TRY_CAST(equipment_3 AS INTEGER) END AS equipment_3,
    CASE WHEN pedestrian_location = '-1' THEN 0 WHEN regexp_full_match(pedestrian_location, '[+-]?[0-9]+') THEN TRY_CAST(pedestrian_location AS INTEGER) END AS pedestrian_location,
    CASE WHEN pedestrian_action = '-1' THEN 0 WHEN regexp_full_match(pedestrian_action, '[+-]?[0-9]+') THEN TRY_CAST(pedestrian_action AS INTEGER) END AS pedestrian_action,
    CASE WHEN pedestrian_alone = '-1' THEN 0 WHEN regexp_full_match(pedestrian_alone, '[+-]?[0-9]+') THEN TRY_CAST(pedestrian_alone AS INTEGER) END AS pedestrian_alone
    FROM (
      SELECT line_id, delivery_id, delivered_at, line_no, len(fields) AS n_fields,
    regexp_replace(fields[1], '^[\s"]+|[\s"]+$', '', 'g') AS first_field,
    regexp_replace(nullif(fields[1], ''), '^[\s"]+|[\s"]+$', '', 'g') AS id_text,
        replace(nullif(fields[2], ''), '"', '') AS vehicle_id,
        regexp_replace(nullif(fields[5], ''), '^[\s"]+|[\s"]+$', '', 'g') AS user_type,
    regexp_replace(nullif(fields[6], ''), '^[\s"]+|[\s"]+$', '', 'g') AS severity,
    regexp_replace(nullif(fields[7], ''), '^[\s"]+|[\s"]+$', '', 'g') AS gender,
    regexp_replace(nullif(fields[8], ''), '^[\s"]+|[\s"]+$', '', 'g') AS birth_year,
    regexp_replace(nullif(fields[10], ''), '^[\s"]+|[\s"]+$', '', 'g') AS equipment_1,
    regexp_replace(nullif(fields[11], ''), '^[\s"]+|[\s"]+$', '', 'g') AS equipment_2,
    regexp_replace(nullif(fields[12], ''), '^[\s"]+|[\s"]+$', '', 'g') AS equipment_3,
    regexp_replace(nullif(fields[13], ''), '^[\s"]+|[\s"]+$', '', 'g') AS pedestrian_location,
    CASE regexp_replace(nullif(fields[14], ''), '^[\s"]+|[\s"]+$', '', 'g') WHEN 'A' THEN '10' WHEN 'B' THEN '0' ELSE regexp_replace(nullif(fields[14], ''), '^[\s"]+|[\s"]+$', '', 'g') END AS pedestrian_action,
    regexp_replace(nullif(fields[15], ''), '^[\s"]+|[\s"]+$', '', 'g') AS pedestrian_alone
      FROM delivered_fields WHERE file_kind = 'users'
    )
    WHERE first_field IS DISTINCT FROM 'Num_Acc' AND n_fields >= 15
  )
  WHERE accident_id IS NOT NULL AND vehicle_id IS NOT NULL AND user_type IS NOT NULL AND severity IS NOT NULL AND gender IS NOT NULL AND birth_year IS NOT NULL AND equipment_1 IS NOT NULL AND equipment_2 IS NOT NULL AND equipment_3 IS NOT NULL AND pedestrian_location IS NOT NULL AND pedestrian_action IS NOT NULL AND pedestrian_alone IS NOT NULL
),
delivered_vehicles AS (
  SELECT * FROM (
    SELECT line_id, delivery_id, delivered_at, line_no, vehicle_id,
      CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+') THEN TRY_CAST(id_text AS BIGINT) END AS accident_id,
      CASE WHEN vehicle_type = '-1' THEN 0 WHEN regexp_full_match(vehicle_type, '[+-]?[0-9]+') THEN TRY_CAST(vehicle_type AS INTEGER) END AS vehicle_type,
    CASE WHEN fixed_obstacle = '-1' THEN 0 WHEN regexp_full_match(fixed_obstacle, '[+-]?[0-9]+') THEN TRY_CAST(fixed_obstacle AS INTEGER) END AS fixed_obstacle,
    CASE WHEN movable_obstacle = '-1' THEN 0 WHEN regexp_full_match(movable_obstacle, '[+-]?[0-9]+') THEN TRY_CAST(movable_obstacle AS INTEGER) END AS movable_obstacle,
    CASE WHEN impact_point = '-1' THEN 0 WHEN regexp_full_match(impact_point, '[+-]?[0-9]+') THEN TRY_CAST(impact_point AS INTEGER) END AS impact_point,
    CASE WHEN maneuver = '-1' THEN 0 WHEN regexp_full_match(maneuver, '[+-]?[0-9]+') THEN TRY_CAST(maneuver AS INTEGER) END AS maneuver,
    CASE WHEN motor = '-1' THEN 0 WHEN regexp_full_match(motor, '[+-]?[0-9]+') THEN TRY_CAST(motor AS INTEGER) END AS motor
    FROM (
      SELECT line_id, delivery_id, delivered_at, line_no, len(fields) AS n_fields,
    regexp_replace(fields[1], '^[\s"]+|[\s"]+$', '', 'g') AS first_field,
    regexp_replace(nullif(fields[1], ''), '^[\s"]+|[\s"]+$', '', 'g') AS id_text,
        replace(nullif(fields[2], ''), '"', '') AS vehicle_id,
        regexp_replace(nullif(fields[5], ''), '^[\s"]+|[\s"]+$', '', 'g') AS vehicle_type,
    regexp_replace(nullif(fields[6], ''), '^[\s"]+|[\s"]+$', '', 'g') AS fixed_obstacle,
    regexp_replace(nullif(fields[7], ''), '^[\s"]+|[\s"]+$', '', 'g') AS movable_obstacle,
    regexp_replace(nullif(fields[8], ''), '^[\s"]+|[\s"]+$', '', 'g') AS impact_point,
    regexp_replace(nullif(fields[9], ''), '^[\s"]+|[\s"]+$', '', 'g') AS maneuver,
    regexp_replace(nullif(fields[10], ''), '^[\s"]+|[\s"]+$', '', 'g') AS motor
      FROM delivered_fields WHERE file_kind = 'vehicles'
    )
    WHERE first_field IS DISTINCT FROM 'Num_Acc' AND n_fields >= 10
  )
  WHERE accident_id IS NOT NULL AND vehicle_id IS NOT NULL AND vehicle_type IS NOT NULL AND fixed_obstacle IS NOT NULL AND movable_obstacle IS NOT NULL AND impact_point IS NOT NULL AND maneuver IS NOT NULL AND motor IS NOT NULL
)
