WITH strangers AS (
    SELECT request_id FROM (SELECT request_id, unnest(line_items) AS l FROM invoice_requests)
    WHERE trim(l.provider) <> ''
        AND l.provider NOT IN (SELECT code FROM master_data WHERE kind = 'PROVIDER')
), checked AS (
    SELECT request_id, o.office, o.last_number, doc_number, line_items,
        row_number() OVER (ORDER BY requested_at, request_id) AS turn,
        r.source IS NOT NULL AND r.series IS NOT NULL AND doc_number IS NOT NULL AS brought,
        if(brought, r.source, o.source) AS source, if(brought, r.series, o.series) AS series,
        CASE
            WHEN branch.office IS NULL
                OR r.implant IS NOT NULL AND implant.parent IS DISTINCT FROM r.branch THEN 'office'
            WHEN coalesce(trim(r.seller), '') = '' THEN 'seller'
            WHEN o.resolution.enforce AND o.resolution.expires < DATE '2025-07-01' THEN 'expired'
            WHEN r.request_id IN (FROM strangers) THEN 'provider'
            WHEN coalesce(len(line_items), 0) = 0 THEN 'empty'
        END AS fault
    FROM invoice_requests r
    LEFT JOIN offices branch ON branch.office = r.branch
    LEFT JOIN offices implant ON implant.office = r.implant
    LEFT JOIN offices branch_delegate ON branch_delegate.office = branch.delegate
    LEFT JOIN offices implant_delegate ON implant_delegate.office = implant.delegate
    LEFT JOIN offices o ON o.office
        = coalesce(branch_delegate.office, implant_delegate.office, implant.office, branch.office)
), ahead AS (
    SELECT * FROM checked c
    WHERE fault IS NULL AND NOT EXISTS (
        SELECT 1 FROM offices o
        WHERE o.source = c.source AND o.series = c.series
            AND o.last_number >= if(c.brought, c.doc_number, c.last_number + 1)
    )
), claims AS (
    -- Of the offices that count in one series, the first to do so leaves all others behind.
    SELECT request_id, source, series, turn, brought,
        last_number + row_number() OVER (PARTITION BY office ORDER BY turn) AS number
    FROM ahead WHERE NOT brought
    QUALIFY office = first_value(office) OVER (PARTITION BY source, series ORDER BY turn)
    UNION ALL
    SELECT request_id, source, series, turn, brought, doc_number FROM ahead WHERE brought
), stops AS (
    -- A counter stops at the first number that was brought before it got there.
    SELECT source, series, min(number) AS stop
    FROM claims counted JOIN claims other USING (source, series, number)
    WHERE NOT counted.brought AND other.turn < counted.turn
    GROUP BY source, series
), issued AS (
    SELECT request_id, source, series, number
    FROM claims LEFT JOIN stops USING (source, series)
    WHERE brought OR stop IS NULL OR number < stop
    QUALIFY turn = min(turn) OVER (PARTITION BY source, series, number)
)
SELECT request_id, office,
    coalesce(fault, if(number IS NULL, 'duplicate', 'issued')) AS status,
    issued.source, issued.series, number AS invoice_number,
    coalesce(list_sum([coalesce(l.amount, 0) + coalesce(l.vat, 0) FOR l IN line_items]), 0)
        ::DECIMAL(19, 4) AS total
FROM checked LEFT JOIN issued USING (request_id)
