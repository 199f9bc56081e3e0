SELECT accident_id, year, received_at FROM latest
WHERE accident_id NOT IN (SELECT accident_id FROM places)
