SELECT accident_id, severity, equipment_1, equipment_2, equipment_3, user_type FROM persons
