WITH headers AS (
    SELECT b.*, if(trim(b.branch) <> '', b.branch, 'OFP') AS home
    FROM bookings b
    WHERE b.booking_id IN (SELECT booking_id FROM billing_queue)
    QUALIFY row_number() OVER (PARTITION BY locator ORDER BY booking_id) = 1
)
SELECT locator, booking_id, home AS branch, i.office AS implant,
    o.office IS NOT NULL AS branch_known,
    [u FOR u IN [i.unit, o.unit, head.unit] IF trim(u) <> ''][1] AS unit,
    coalesce(m.sale_type, 1) AS sale_type,
    [c FOR c IN [i.cost_center, o.cost_center, h.department, h.cost_center] IF trim(c) <> ''][1]
        AS fee_cost_center
FROM headers h
LEFT JOIN offices o ON o.office = home
LEFT JOIN offices i ON i.office = h.implant AND i.parent = h.branch AND trim(h.branch) <> ''
LEFT JOIN offices head ON head.office = 'OFP'
LEFT JOIN master_data m ON m.kind = 'AGENT' AND m.code = h.agent
