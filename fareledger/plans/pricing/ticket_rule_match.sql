WITH exempt_airports AS (SELECT code FROM master_data WHERE kind = 'AIRPORT' AND exempt),
trips AS (
    SELECT booking_id,
        list(origin ORDER BY seq NULLS FIRST, segment_id)[1]
            = list(destination ORDER BY seq NULLS FIRST, segment_id)[-1] AS returns,
        bool_or(origin IN (FROM exempt_airports) OR destination IN (FROM exempt_airports)) AS exempt
    FROM flight_segments
    GROUP BY booking_id
), described AS (
    SELECT t.ticket_id, b.scope, upper(trim(b.client)) AS client, b.branch, b.implant,
        if(trim(b.tour_code) <> '', b.tour_code, t.tour_code) AS tour_code,
        upper(trim(t.airline)) AS airline, t.method, t.currency,
        if(trim(t.reissue_of) <> '', 1, 2) AS reissue,
        if(t.ticket_type = 'EMD' OR d.emd OR trim(t.penalty_code) <> '', 1, 2) AS emd,
        if(trips.exempt, 1, 2) AS exempt,
        if(returns, 2, 1) AS one_way
    FROM tickets t
    JOIN bookings b USING (booking_id)
    LEFT JOIN trips USING (booking_id)
    LEFT JOIN master_data d ON d.kind = 'DOC_TYPE' AND d.code = t.ticket_type
)
SELECT ticket_id, line_id, rule_id, fee_concept
FROM described t
JOIN fee_rules r ON r.item_concept = if(t.scope = 2, 'TKI', 'TKN')
WHERE r.active AND coalesce(trim(r.service_type), '') = ''
    AND (r.scope IS NULL OR r.scope IN (3, t.scope))
    AND (coalesce(trim(r.client), '') = '' OR r.client = t.client)
    AND (coalesce(trim(r.branch), '') = '' OR r.branch = t.branch)
    AND (coalesce(trim(r.implant), '') = '' OR r.implant = t.implant)
    AND (coalesce(trim(r.tour_code), '') = '' OR r.tour_code = t.tour_code)
    AND (coalesce(trim(r.airline), '') = '' OR r.airline = t.airline)
    AND (coalesce(trim(r.method), '') = '' OR r.method = t.method)
    AND (coalesce(trim(r.currency), '') = '' OR r.currency = t.currency)
    AND r.reissue IN (0, 3, t.reissue) AND r.emd IN (0, 3, t.emd)
    AND r.exempt IN (0, 3, t.exempt) AND r.one_way IN (0, 3, t.one_way)
