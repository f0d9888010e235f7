SELECT DISTINCT unit_id, nr, level_code::INTEGER AS level_code FROM master_owners WHERE level_code >= 18
