WITH successes AS (SELECT DISTINCT event_id, attempt_id FROM fetch_attempts WHERE http_status = 200),
     units AS (SELECT event_id, unit_id FROM fetch_attempts UNION SELECT event_id, unit_id FROM unit_payloads)
SELECT event_id, 'payload_lost' AS problem FROM successes ANTI JOIN unit_payloads USING (event_id)
UNION SELECT event_id, 'success_not_logged' FROM unit_payloads ANTI JOIN successes USING (event_id)
UNION SELECT event_id, 'fetched_again' FROM successes GROUP BY event_id HAVING count(*) > 1
UNION SELECT event_id, 'several_units' FROM units GROUP BY event_id HAVING count(*) > 1
UNION SELECT event_id, 'too_many_attempts' FROM fetch_attempts WHERE attempt > 3
