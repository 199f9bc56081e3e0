SELECT accident_id, person_count FROM summary
