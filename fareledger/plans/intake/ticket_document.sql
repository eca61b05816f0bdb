WITH airlines AS (SELECT * FROM master_data WHERE kind = 'AIRLINE'),
branches AS (SELECT * FROM offices WHERE parent IS NULL),
resolved AS (
    SELECT t.ticket_id, t.ticket_type, b.scope,
        coalesce(
            (SELECT min(code) FROM airlines WHERE code = upper(trim(t.airline))),
            (SELECT min(code) FROM airlines WHERE alt_code = upper(trim(t.airline)))
        ) AS airline,
        coalesce(
            (SELECT min(office) FROM branches WHERE office = t.issuing_branch),
            (SELECT min(office) FROM branches WHERE alt_code = t.issuing_branch)
        ) AS issuing_branch
    FROM tickets t LEFT JOIN bookings b USING (booking_id)
)
SELECT ticket_id, airline,
    coalesce(d.code, CASE scope WHEN 1 THEN a.domestic_doc WHEN 2 THEN a.international_doc END,
        'ETK') AS doc_type,
    if(a.off_gds, airline, 'BSP') AS distributor,
    issuing_branch
FROM resolved
LEFT JOIN airlines a ON a.code = airline
LEFT JOIN master_data d ON d.kind = 'DOC_TYPE' AND d.code = ticket_type
