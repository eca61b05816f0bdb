SELECT date_trunc('month', requested_at)::DATE AS month, branch, currency,
    coalesce(l.vat_rate, 0)::DECIMAL(8, 4) AS vat_rate,
    count(DISTINCT request_id) AS request_count, count(*) AS line_count,
    coalesce(sum(l.amount), 0)::DECIMAL(29, 4) AS tax_base,
    coalesce(sum(l.vat), 0)::DECIMAL(29, 4) AS vat_charged,
    coalesce(sum(round(l.amount * l.vat_rate * 0.01, 2)), 0)::DECIMAL(29, 4) AS vat_due,
    (vat_due - vat_charged)::DECIMAL(29, 4) AS shortfall
FROM (SELECT *, unnest(line_items) AS l FROM invoice_requests)
GROUP BY 1, 2, 3, 4
