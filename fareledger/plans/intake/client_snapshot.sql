SELECT b.booking_id, a.client AS account,
    CASE WHEN by_code.client IS NOT NULL THEN 'code' WHEN a.client IS NOT NULL THEN 'tax_id'
        ELSE 'none' END AS matched_by,
    coalesce(if(trim(b.client_name) <> '', b.client_name, a.name), '') AS client_name,
    coalesce(if(trim(b.address) <> '', b.address, a.address), '') AS address,
    coalesce(if(trim(b.city) <> '', b.city, a.city), '') AS city,
    coalesce(if(trim(b.phone) <> '', b.phone, a.phone), '') AS phone,
    coalesce(if(trim(b.email) <> '', b.email, a.email), '') AS email,
    a.profile IS NOT NULL AS has_profile
FROM bookings b
LEFT JOIN client_accounts by_code ON by_code.client = upper(trim(b.client))
LEFT JOIN client_accounts a ON a.client = coalesce(by_code.client, upper(trim(b.client_tax_id)))
