WITH services AS (
    SELECT booking_id, count(*) AS offered, count(*) FILTER (used) AS invoiced,
        sum(price) AS quoted, coalesce(sum(price) FILTER (used), 0) AS billed
    FROM (
        SELECT *, coalesce(fare, 0) + coalesce(vat, 0) + coalesce(other, 0) AS price
        FROM booked_services
    )
    GROUP BY booking_id
), mentioned AS (SELECT DISTINCT trim(unnest(string_split(quotes, ','))) AS code
    FROM invoice_requests)
SELECT booking_id, quotation.code AS quote, quotation.state AS old_state,
    m.code IS NOT NULL AS touched,
    coalesce(s.quoted, 0)::DECIMAL(19, 4) AS quoted,
    coalesce(s.billed, 0)::DECIMAL(19, 4) AS billed,
    CASE
        WHEN NOT touched THEN quotation.state
        WHEN quotation.is_group AND quotation.closing THEN 3
        WHEN s.quoted > s.billed OR offered > 1 AND invoiced < offered THEN 2
        ELSE 3
    END AS new_state
FROM bookings
LEFT JOIN services s USING (booking_id)
LEFT JOIN mentioned m ON m.code = quotation.code AND m.code <> ''
WHERE quotation IS NOT NULL
