SELECT
  count(*) FILTER (WHERE equipment_1 > 0 OR equipment_2 > 0 OR equipment_3 > 0)::BIGINT AS equipped_any,
  count(*) FILTER (WHERE equipment_1 = 0 AND equipment_2 = 0 AND equipment_3 = 0)::BIGINT AS unequipped_all,
  count(*) FILTER (WHERE equipment_1 > 0)::BIGINT AS equipped_first,
  count(*) FILTER (WHERE equipment_1 = 0)::BIGINT AS unequipped_first
FROM persons
