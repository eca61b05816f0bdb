WITH sums AS (
    SELECT request_id, automatic, imported, a.profile.vat_exempt,
        len([l FOR l IN line_items IF l.vat <> 0]) > 0 AS charges_vat,
        coalesce(list_sum([l.vat FOR l IN line_items]), 0)::DECIMAL(19, 4) AS stored_vat,
        round(coalesce(list_sum([l.amount * l.vat_rate * 0.01 FOR l IN line_items]), 0), 2)
            ::DECIMAL(19, 4) AS computed_vat
    FROM invoice_requests LEFT JOIN client_accounts a USING (client)
)
SELECT request_id, 'tolerance' AS rule, stored_vat, computed_vat
FROM sums
WHERE NOT automatic AND abs(stored_vat - computed_vat) >= 2
UNION ALL
SELECT request_id, 'exempt', stored_vat, computed_vat
FROM sums
WHERE imported IS NOT TRUE AND vat_exempt AND charges_vat
