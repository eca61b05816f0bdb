WITH requests AS (
    SELECT coalesce(currency, '') AS currency, branch, coalesce(implant, '') AS implant, client,
        list_sum([l.amount FOR l IN line_items IF l.kind = 'ticket']) AS for_tickets,
        list_sum([l.amount FOR l IN line_items IF l.kind = 'admin_fee']) AS for_fees,
        list_sum([l.amount FOR l IN line_items IF l.kind = 'service']) AS for_services,
        list_sum([l.vat FOR l IN line_items]) AS tax
    FROM invoice_requests
)
SELECT CASE grouping(branch, implant) WHEN 0 THEN 'implant' WHEN 1 THEN 'branch' ELSE 'currency' END
        AS level,
    currency, branch, implant, count(*) AS request_count, count(DISTINCT client) AS client_count,
    coalesce(sum(for_tickets), 0)::DECIMAL(29, 4) AS ticket_sales,
    coalesce(sum(for_fees), 0)::DECIMAL(29, 4) AS admin_fees,
    coalesce(sum(for_services), 0)::DECIMAL(29, 4) AS service_sales,
    coalesce(sum(tax), 0)::DECIMAL(29, 4) AS vat
FROM requests
GROUP BY currency, ROLLUP (branch, implant)
