SELECT accident_id, year FROM latest
WHERE accident_id NOT IN (SELECT accident_id FROM persons)
