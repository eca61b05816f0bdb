WITH triples AS (
    SELECT DISTINCT s.concept, a.client, a.company_type || '/' || c.concept_type AS category,
        coalesce([u FOR u IN [i.unit, o.unit, head.unit] IF trim(u) <> ''][1], '') AS unit
    FROM booked_services s
    JOIN bookings b USING (booking_id)
    JOIN master_data c ON c.kind = 'CONCEPT' AND c.code = s.concept
    JOIN client_accounts a ON a.client = upper(trim(b.client))
    LEFT JOIN offices o ON o.office = b.branch
    LEFT JOIN offices i ON i.office = b.implant AND i.parent = b.branch
    LEFT JOIN offices head ON head.office = 'OFP'
), levies AS (
    SELECT owner_kind, owner, e.code, e.kind, tax.unit_rates
    FROM (SELECT kind AS owner_kind, code AS owner, unnest(schedule) AS e FROM master_data)
    LEFT JOIN master_data tax ON tax.kind = 'TAX' AND tax.code = e.code
    WHERE e.kind IN ('I', 'R') AND e.code IS NOT NULL
), rated AS (
    SELECT concept, client, t.unit, code, kind, lower(owner_kind) AS origin,
        [r.rate FOR r IN unit_rates IF r.unit = t.unit AND r.rate IS NOT NULL][1] AS rate
    FROM triples t
    JOIN levies
        ON owner_kind = 'CONCEPT' AND owner = concept OR owner_kind = 'FISCAL' AND owner = category
), fiscal AS (SELECT * FROM rated WHERE origin = 'fiscal' AND rate IS NOT NULL)
SELECT * FROM fiscal
UNION
SELECT * REPLACE (coalesce(rate, 0)::DECIMAL(8, 4) AS rate)
FROM rated ANTI JOIN fiscal USING (concept, client, unit)
WHERE origin = 'concept'
