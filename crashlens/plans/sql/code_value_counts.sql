SELECT 'crashes' AS source, 'day' AS column_name, day AS value, count(*)::BIGINT AS n FROM characteristics GROUP BY day
UNION ALL
SELECT 'crashes' AS source, 'month' AS column_name, month AS value, count(*)::BIGINT AS n FROM characteristics GROUP BY month
UNION ALL
SELECT 'crashes' AS source, 'year' AS column_name, year AS value, count(*)::BIGINT AS n FROM characteristics GROUP BY year
UNION ALL
SELECT 'crashes' AS source, 'hour' AS column_name, hour AS value, count(*)::BIGINT AS n FROM characteristics GROUP BY hour
UNION ALL
SELECT 'crashes' AS source, 'light' AS column_name, light AS value, count(*)::BIGINT AS n FROM characteristics GROUP BY light
UNION ALL
SELECT 'crashes' AS source, 'agglomeration' AS column_name, agglomeration AS value, count(*)::BIGINT AS n FROM characteristics GROUP BY agglomeration
UNION ALL
SELECT 'crashes' AS source, 'intersection' AS column_name, intersection AS value, count(*)::BIGINT AS n FROM characteristics GROUP BY intersection
UNION ALL
SELECT 'crashes' AS source, 'weather' AS column_name, weather AS value, count(*)::BIGINT AS n FROM characteristics GROUP BY weather
UNION ALL
SELECT 'crashes' AS source, 'collision_type' AS column_name, collision_type AS value, count(*)::BIGINT AS n FROM characteristics GROUP BY collision_type
UNION ALL
SELECT 'crash_places' AS source, 'road_category' AS column_name, road_category AS value, count(*)::BIGINT AS n FROM places GROUP BY road_category
UNION ALL
SELECT 'crash_places' AS source, 'traffic_regime' AS column_name, traffic_regime AS value, count(*)::BIGINT AS n FROM places GROUP BY traffic_regime
UNION ALL
SELECT 'crash_places' AS source, 'lane_count' AS column_name, lane_count AS value, count(*)::BIGINT AS n FROM places GROUP BY lane_count
UNION ALL
SELECT 'crash_places' AS source, 'cycle_lane' AS column_name, cycle_lane AS value, count(*)::BIGINT AS n FROM places GROUP BY cycle_lane
UNION ALL
SELECT 'crash_places' AS source, 'longitudinal_profile' AS column_name, longitudinal_profile AS value, count(*)::BIGINT AS n FROM places GROUP BY longitudinal_profile
UNION ALL
SELECT 'crash_places' AS source, 'upstream_marker' AS column_name, upstream_marker AS value, count(*)::BIGINT AS n FROM places GROUP BY upstream_marker
UNION ALL
SELECT 'crash_places' AS source, 'upstream_distance' AS column_name, upstream_distance AS value, count(*)::BIGINT AS n FROM places GROUP BY upstream_distance
UNION ALL
SELECT 'crash_places' AS source, 'plan_layout' AS column_name, plan_layout AS value, count(*)::BIGINT AS n FROM places GROUP BY plan_layout
UNION ALL
SELECT 'crash_places' AS source, 'surface' AS column_name, surface AS value, count(*)::BIGINT AS n FROM places GROUP BY surface
UNION ALL
SELECT 'crash_places' AS source, 'infrastructure' AS column_name, infrastructure AS value, count(*)::BIGINT AS n FROM places GROUP BY infrastructure
UNION ALL
SELECT 'crash_places' AS source, 'situation' AS column_name, situation AS value, count(*)::BIGINT AS n FROM places GROUP BY situation
UNION ALL
SELECT 'crash_places' AS source, 'near_school' AS column_name, near_school AS value, count(*)::BIGINT AS n FROM places GROUP BY near_school
UNION ALL
SELECT 'road_users' AS source, 'user_type' AS column_name, user_type AS value, count(*)::BIGINT AS n FROM persons GROUP BY user_type
UNION ALL
SELECT 'road_users' AS source, 'severity' AS column_name, severity AS value, count(*)::BIGINT AS n FROM persons GROUP BY severity
UNION ALL
SELECT 'road_users' AS source, 'gender' AS column_name, gender AS value, count(*)::BIGINT AS n FROM persons GROUP BY gender
UNION ALL
SELECT 'road_users' AS source, 'birth_year' AS column_name, birth_year AS value, count(*)::BIGINT AS n FROM persons GROUP BY birth_year
UNION ALL
SELECT 'road_users' AS source, 'equipment_1' AS column_name, equipment_1 AS value, count(*)::BIGINT AS n FROM persons GROUP BY equipment_1
UNION ALL
SELECT 'road_users' AS source, 'equipment_2' AS column_name, equipment_2 AS value, count(*)::BIGINT AS n FROM persons GROUP BY equipment_2
UNION ALL
SELECT 'road_users' AS source, 'equipment_3' AS column_name, equipment_3 AS value, count(*)::BIGINT AS n FROM persons GROUP BY equipment_3
UNION ALL
SELECT 'road_users' AS source, 'pedestrian_location' AS column_name, pedestrian_location AS value, count(*)::BIGINT AS n FROM persons GROUP BY pedestrian_location
UNION ALL
SELECT 'road_users' AS source, 'pedestrian_action' AS column_name, pedestrian_action AS value, count(*)::BIGINT AS n FROM persons GROUP BY pedestrian_action
UNION ALL
SELECT 'road_users' AS source, 'pedestrian_alone' AS column_name, pedestrian_alone AS value, count(*)::BIGINT AS n FROM persons GROUP BY pedestrian_alone
UNION ALL
SELECT 'crash_vehicles' AS source, 'vehicle_type' AS column_name, vehicle_type AS value, count(*)::BIGINT AS n FROM vehicles GROUP BY vehicle_type
UNION ALL
SELECT 'crash_vehicles' AS source, 'fixed_obstacle' AS column_name, fixed_obstacle AS value, count(*)::BIGINT AS n FROM vehicles GROUP BY fixed_obstacle
UNION ALL
SELECT 'crash_vehicles' AS source, 'movable_obstacle' AS column_name, movable_obstacle AS value, count(*)::BIGINT AS n FROM vehicles GROUP BY movable_obstacle
UNION ALL
SELECT 'crash_vehicles' AS source, 'impact_point' AS column_name, impact_point AS value, count(*)::BIGINT AS n FROM vehicles GROUP BY impact_point
UNION ALL
SELECT 'crash_vehicles' AS source, 'maneuver' AS column_name, maneuver AS value, count(*)::BIGINT AS n FROM vehicles GROUP BY maneuver
UNION ALL
SELECT 'crash_vehicles' AS source, 'motor' AS column_name, motor AS value, count(*)::BIGINT AS n FROM vehicles GROUP BY motor
