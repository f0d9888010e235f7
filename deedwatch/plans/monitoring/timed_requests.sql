SELECT DISTINCT * FROM request_log WHERE isfinite(duration_ms) AND duration_ms >= 0
