-- uses: first_deliveries
SELECT *, false AS appended FROM event_ledger
UNION ALL
SELECT * EXCLUDE (delivery_id, received_at), true FROM first_deliveries ANTI JOIN event_ledger USING (seq)
