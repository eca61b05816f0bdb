WITH trips AS (
    SELECT booking_id,
        list(origin ORDER BY seq NULLS FIRST, segment_id)[1]
            = list(destination ORDER BY seq NULLS FIRST, segment_id)[-1] AS returns
    FROM flight_segments
    GROUP BY booking_id
), banded AS (
    SELECT t.ticket_id, b.scope, a.profile AS p,
        CASE
            WHEN b.scope = 1 THEN if(returns, 2, 1)
            WHEN coalesce(t.fare, 0) <= 300 THEN 3
            WHEN t.fare <= 500 THEN 4
            WHEN t.fare <= 800 THEN 5
            ELSE 6
        END AS place
    FROM tickets t
    JOIN bookings b USING (booking_id)
    LEFT JOIN trips USING (booking_id)
    LEFT JOIN client_accounts a ON a.client = upper(trim(b.client))
    WHERE NOT t.used AND NOT t.voided
)
SELECT ticket_id,
    ['one_way', 'round_trip', 'band1', 'band2', 'band3', 'band4'][place] AS tariff,
    if(scope = 2, 'CAI', 'CAN') AS concept,
    if(p.own_tariffs, [p.one_way, p.round_trip, p.band1, p.band2, p.band3, p.band4][place],
        [12, 20, 15, 25, 40, 60][place]) AS amount,
    if(scope = 2, 5, 19)::DECIMAL(8, 4) AS vat_rate,
    round(amount * vat_rate * 0.01, 2)::DECIMAL(19, 4) AS vat,
    (amount + vat)::DECIMAL(19, 4) AS total
FROM banded
WHERE amount > 0
