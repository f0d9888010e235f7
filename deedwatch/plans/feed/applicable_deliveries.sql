-- uses: first_deliveries
SELECT *, CASE event_type WHEN 'slettet' THEN 'SLETTET' ELSE 'KREVER_SYNKRONISERING' END AS status
FROM first_deliveries
WHERE unit_id IS NOT NULL AND event_type IN ('ny', 'endret', 'slettet')
