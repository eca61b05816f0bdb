WITH requested AS (
    SELECT request_id, coalesce(automatic AND a.profile.needs_attachment, false)
        AS needs_attachment,
        coalesce(list_sum([coalesce(l.amount, 0) + coalesce(l.vat, 0) FOR l IN line_items]), 0)
            AS total,
        unnest([
            if(skip_e_invoice IS NOT TRUE AND contingency IS NOT TRUE AND s.enabled, 'e_invoice',
                NULL),
            if(contingency, 'contingency', NULL),
            if(automatic AND imported IS NOT TRUE, 'print', NULL),
            if(skip_posting IS NOT TRUE AND total <> 0, 'posting', NULL)
        ]) AS action
    FROM invoice_requests r
    LEFT JOIN client_accounts a USING (client)
    LEFT JOIN offices o ON o.office = r.branch
    LEFT JOIN master_data s ON s.kind = 'SOURCE' AND s.code = coalesce(r.source, o.source)
    WHERE len(line_items) > 0
)
SELECT request_id, action, needs_attachment FROM requested WHERE action IS NOT NULL
