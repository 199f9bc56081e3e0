SELECT accident_id, max_severity FROM summary
