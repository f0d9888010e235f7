SELECT delivery_id, 'event_type' AS bad_field, event_type AS bad_value FROM feed_events
WHERE event_type NOT IN ('ny', 'endret', 'slettet')
UNION ALL
SELECT delivery_id, 'municipality', municipality FROM feed_events
WHERE NOT regexp_full_match(municipality, '[0-9]{4}')
UNION ALL
SELECT delivery_id, 'event_id', event_id FROM feed_events
WHERE NOT regexp_full_match(event_id, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
