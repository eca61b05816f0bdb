WITH placed AS (
    SELECT r.requested_at,
        coalesce(branch_delegate.office, implant_delegate.office, implant.office, branch.office)
            AS office
    FROM invoice_requests r
    LEFT JOIN offices branch ON branch.office = r.branch
    LEFT JOIN offices implant ON implant.office = r.implant
    LEFT JOIN offices branch_delegate ON branch_delegate.office = branch.delegate
    LEFT JOIN offices implant_delegate ON implant_delegate.office = implant.delegate
    WHERE r.source IS NULL OR r.series IS NULL OR r.doc_number IS NULL
), demand AS (
    SELECT office, count(requested_at) AS drafts,
        count(*) FILTER (requested_at >= '2025-04-02' AND requested_at < '2025-07-01')
            AS recent_drafts
    FROM offices LEFT JOIN placed USING (office)
    GROUP BY office
)
SELECT office, drafts, recent_drafts,
    greatest(least(resolution.range_to, 99999999) - last_number - drafts, 0) AS numbers_left,
    numbers_left * 90 // nullif(recent_drafts, 0) AS days_of_numbers,
    (resolution.expires - DATE '2025-07-01')::INTEGER AS days_to_expiry,
    CASE WHEN numbers_left = 0 THEN 'used_up' WHEN days_to_expiry < 0 THEN 'expired'
        WHEN days_of_numbers < days_to_expiry THEN 'runs_out_early' ELSE 'sufficient' END AS outlook
FROM offices JOIN demand USING (office)
