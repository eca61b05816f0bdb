WITH complete AS (
    SELECT office FROM offices
    WHERE resolution.code IS NOT NULL AND resolution.wording IS NOT NULL
        AND resolution.range_from <> 0 AND resolution.range_to <> 0
), chosen AS (
    SELECT r.request_id, r.contingency, coalesce(implant.office, r.branch) AS own_office,
        CASE
            WHEN implant_delegate.office IN (FROM complete) THEN implant_delegate.office
            WHEN implant_delegate.office IS NOT NULL THEN r.branch
            WHEN implant.office IN (FROM complete) THEN implant.office
            ELSE coalesce(branch_delegate.office, r.branch)
        END AS usual_office
    FROM invoice_requests r
    LEFT JOIN offices branch ON branch.office = r.branch
    LEFT JOIN offices implant ON implant.office = r.implant
    LEFT JOIN offices branch_delegate ON branch_delegate.office = branch.delegate
    LEFT JOIN offices implant_delegate ON implant_delegate.office = implant.delegate
), permits AS (
    SELECT request_id, coalesce(own.office, usual_office) AS office,
        if(own.office IS NULL, usual.resolution, own.contingency_resolution) AS permit
    FROM chosen
    LEFT JOIN offices usual ON usual.office = usual_office
    LEFT JOIN offices own
        ON own.office = if(contingency, own_office, NULL) AND own.contingency_resolution IS NOT NULL
)
SELECT request_id, office, permit.code AS resolution,
    (permit.expires - DATE '2025-07-01')::INTEGER AS days_left,
    CASE
        WHEN permit.code IS NULL THEN 'missing'
        WHEN permit.enforce AND days_left < 0 THEN 'expired'
        WHEN permit.alert AND permit.alert_days > 0
            AND days_left <= permit.alert_days THEN 'warning'
        ELSE 'ok'
    END AS state
FROM permits
