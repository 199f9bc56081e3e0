SELECT u.accident_id, u.vehicle_id, u.user_type, u.severity FROM persons u
WHERE NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.accident_id = u.accident_id AND v.vehicle_id = u.vehicle_id)
