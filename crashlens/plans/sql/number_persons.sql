SELECT accident_id,
  row_number() OVER (PARTITION BY accident_id ORDER BY vehicle_id, user_type, severity, gender,
    birth_year, equipment_1, equipment_2, equipment_3, pedestrian_location, pedestrian_action,
    pedestrian_alone, received_at)::INTEGER AS person_no,
  vehicle_id, user_type, severity, gender, birth_year, equipment_1, equipment_2, equipment_3,
  pedestrian_location, pedestrian_action, pedestrian_alone, received_at
FROM persons
