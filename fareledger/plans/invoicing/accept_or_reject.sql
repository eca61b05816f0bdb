WITH decided AS (
    SELECT request_id,
        concat_ws(',',
            CASE WHEN len([l FOR l IN line_items
                IF l.kind = 'ticket' AND l.method = 'TC'
                    AND coalesce(trim(l.auth_code), '') = '']) > 0
                THEN 'card_auth' END,
            CASE WHEN coalesce(len(line_items), 0) = 0 THEN 'empty' END,
            CASE WHEN implant IS NOT NULL AND o.office IS NULL THEN 'implant' END,
            CASE WHEN coalesce(trim(seller), '') = '' THEN 'seller' END,
            CASE WHEN NOT automatic
                AND len([l FOR l IN line_items IF l.kind = 'ticket' AND trim(l.route) <> '']) > 5
                THEN 'ticket_cap' END
        ) AS failed
    FROM invoice_requests r
    LEFT JOIN offices o ON o.office = r.implant AND o.parent = r.branch
)
SELECT request_id, failed = '' AS accepted, failed FROM decided
