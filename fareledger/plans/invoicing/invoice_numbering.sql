WITH placed AS (
    SELECT r.*, r.source IS NOT NULL AND r.series IS NOT NULL AND doc_number IS NOT NULL AS brought,
        coalesce(branch_delegate.office, implant_delegate.office, implant.office, branch.office)
            AS office
    FROM invoice_requests r
    LEFT JOIN offices branch ON branch.office = r.branch
    LEFT JOIN offices implant ON implant.office = r.implant
    LEFT JOIN offices branch_delegate ON branch_delegate.office = branch.delegate
    LEFT JOIN offices implant_delegate ON implant_delegate.office = implant.delegate
), counted AS (
    SELECT request_id, office, o.source, o.series, o.resolution.range_to,
        o.last_number + row_number() OVER (PARTITION BY office ORDER BY requested_at, request_id)
            AS n
    FROM placed LEFT JOIN offices o USING (office)
    WHERE NOT brought
), decided AS (
    SELECT request_id, office, source, series, n::VARCHAR AS digits,
        CASE WHEN office IS NULL THEN 'no_office' WHEN n > 99999999 OR n > range_to THEN 'exhausted'
            ELSE 'numbered' END AS state
    FROM counted
    UNION ALL
    SELECT request_id, NULL, source, series, doc_number::VARCHAR,
        'brought' FROM placed WHERE brought
)
SELECT request_id, state, office,
    if(state IN ('brought', 'numbered'), source, NULL) AS source,
    if(state IN ('brought', 'numbered'), series, NULL) AS series,
    if(state IN ('brought', 'numbered'), repeat('0', 8 - length(digits)) || digits, NULL)
        AS invoice_number
FROM decided
