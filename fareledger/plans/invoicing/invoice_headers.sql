WITH typed AS (
    SELECT r.*,
        [t FOR t IN [ticket.invoice_type, fee.invoice_type, service.invoice_type]
            IF trim(t) <> ''][1] AS derived
    FROM invoice_requests r
    LEFT JOIN master_data ticket ON ticket.kind = 'CONCEPT'
        AND ticket.code = [l.concept FOR l IN line_items IF l.kind = 'ticket'][-1]
    LEFT JOIN master_data fee ON fee.kind = 'CONCEPT'
        AND fee.code = [l.concept FOR l IN line_items IF l.kind = 'admin_fee'][-1]
    LEFT JOIN master_data service ON service.kind = 'CONCEPT'
        AND service.code = [l.concept FOR l IN line_items IF l.kind = 'service'][-1]
    WHERE len(line_items) > 0
)
SELECT request_id, branch, client, a.name AS client_name, a.address, a.city, currency, fx_rate,
    requested_at::DATE AS due_on,
    coalesce(list_sum([l.amount FOR l IN line_items]), 0)::DECIMAL(19, 4) AS net,
    coalesce(list_sum([l.vat FOR l IN line_items]), 0)::DECIMAL(19, 4) AS vat,
    (net + vat)::DECIMAL(19, 4) AS total,
    coalesce(nullif(derived, 'RM'), 'FA') AS invoice_type
FROM typed LEFT JOIN client_accounts a USING (client)
