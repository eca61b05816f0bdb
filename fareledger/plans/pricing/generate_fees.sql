WITH trips AS (
    SELECT booking_id,
        list(origin ORDER BY seq NULLS FIRST, segment_id)[1]
            = list(destination ORDER BY seq NULLS FIRST, segment_id)[-1] AS returns
    FROM flight_segments
    GROUP BY booking_id
), pending AS (
    SELECT t.ticket_id, t.ticket_number, t.fee_method, coalesce(t.fare, 0) AS fare, b.scope, b.fees,
        returns, a.profile AS p,
        coalesce(if(trim(t.method) <> '', t.method = 'TC', trim(t.card1.card_type) <> ''), false)
            AS by_card
    FROM tickets t
    JOIN bookings b USING (booking_id)
    LEFT JOIN trips USING (booking_id)
    LEFT JOIN client_accounts a ON a.client = upper(trim(b.client))
    WHERE NOT t.used AND NOT t.voided AND b.booking_id IN (SELECT booking_id FROM billing_queue)
), listed AS (
    SELECT *, unnest(fees) AS fee, generate_subscripts(fees, 1) AS fee_no FROM pending
), tariffed AS (
    SELECT *,
        CASE WHEN scope = 1 THEN if(returns, p.round_trip, p.one_way)
            WHEN fare <= 300 THEN p.band1 WHEN fare <= 500 THEN p.band2
            WHEN fare <= 800 THEN p.band3 ELSE p.band4 END AS amount
    FROM pending
    WHERE p.own_tariffs
)
SELECT ticket_id, fee_no::INTEGER AS fee_no, 'supplied' AS origin, fee.concept, fee.amount,
    by_card AS on_credit
FROM listed
WHERE fee.concept IN (SELECT code FROM master_data WHERE kind = 'CONCEPT')
    AND ticket_number = rtrim(fee.ticket_number)[if(length(rtrim(fee.ticket_number)) >= 13, 4, 1):]
UNION ALL
SELECT ticket_id, 0, 'admin', if(scope = 2, 'CAI', 'CAN'), amount,
    if(fee_method IN (SELECT code FROM master_data WHERE kind = 'METHOD'), fee_method = 'TC',
        by_card)
FROM tariffed
WHERE amount > 0
