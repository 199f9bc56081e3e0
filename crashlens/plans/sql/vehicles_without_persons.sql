SELECT v.accident_id, v.vehicle_id, min(v.vehicle_type) AS vehicle_type FROM vehicles v
WHERE NOT EXISTS (SELECT 1 FROM persons u WHERE u.accident_id = v.accident_id AND u.vehicle_id = v.vehicle_id)
GROUP BY v.accident_id, v.vehicle_id
