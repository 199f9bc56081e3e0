SELECT line_id, delivery_id, accident_id, vehicle_id, user_type, severity, gender, birth_year,
  equipment_1, equipment_2, equipment_3, pedestrian_location, pedestrian_action, pedestrian_alone
FROM delivered_users
