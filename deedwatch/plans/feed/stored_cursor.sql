SELECT coalesce(max(state_value)::BIGINT, 1) AS seq FROM sync_state WHERE state_key = 'seq'
