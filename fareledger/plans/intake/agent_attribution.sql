WITH decided AS (
    SELECT b.*, o.fixed_agent, a.seller AS account_seller,
        CASE
            WHEN o.fixed_agent IS NOT NULL THEN 'fixed'
            WHEN o.use_seller THEN 'branch'
            WHEN trim(b.issuing_desk) <> '' AND b.issuing_desk IS DISTINCT FROM b.desk
                AND b.issuing_desk NOT IN (SELECT office FROM offices WHERE parent IS NOT NULL)
                THEN 'foreign_desk'
            ELSE 'booking'
        END AS basis
    FROM bookings b
    LEFT JOIN offices o ON o.office = b.branch
    LEFT JOIN client_accounts by_code ON by_code.client = upper(trim(b.client))
    LEFT JOIN client_accounts a ON a.client = coalesce(by_code.client, upper(trim(b.client_tax_id)))
)
SELECT booking_id,
    CASE basis WHEN 'fixed' THEN fixed_agent WHEN 'booking' THEN d.agent ELSE d.seller END AS agent,
    basis, coalesce(account_seller, '') AS seller
FROM decided d
