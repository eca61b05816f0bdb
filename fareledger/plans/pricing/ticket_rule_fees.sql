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
), matched AS (
    SELECT ticket_id, line_id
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
), day_rates AS (
    SELECT code, first(quote.rate ORDER BY quote.valid_from DESC, place DESC) AS rate
    FROM (SELECT *, unnest(rates) AS quote, generate_subscripts(rates, 1) AS place FROM master_data)
    WHERE kind = 'CURRENCY' AND quote.rate IS NOT NULL AND quote.valid_from <= DATE '2025-07-01'
    GROUP BY code
), priced AS (
    SELECT ticket_id, line_id, fee_concept,
        coalesce(t.fare, 0) + if(r.base = 0, 0, coalesce(t.vat, 0) + coalesce(t.other, 0)) AS worth,
        coalesce(
            [p.amount FOR p IN a.prices
                IF p.concept = fee_concept AND p.amount <> 0 AND NOT p.inactive][1],
            if(r.amount > 0, r.amount, NULL)
        ) AS listed,
        if(listed IS NULL AND r.base IS DISTINCT FROM 2 AND r.rate > 0, r.rate, NULL) AS share,
        t.currency <> fee_currency AND (listed IS NOT NULL OR share IS NULL AND r.base IN (0, 1))
            AS foreign_price,
        if(foreign_price AND fee_currency <> 'LOC', d.rate, 1) AS day_rate,
        if(foreign_price AND t.currency <> 'LOC',
            nullif(coalesce(nullif(b.fx_rate, 0), own.rate), 0), 1) AS booking_rate,
        r.base, r.bands, t.commission
    FROM matched
    JOIN tickets t USING (ticket_id)
    JOIN bookings b USING (booking_id)
    JOIN fee_rules r USING (line_id)
    LEFT JOIN client_accounts a ON a.client = r.client
    LEFT JOIN day_rates d ON d.code = fee_currency
    LEFT JOIN day_rates own ON own.code = t.currency
), converted AS (
    -- Whole numbers, because DuckDB divides decimals in floating point.
    SELECT *,
        CASE
            WHEN listed IS NOT NULL THEN listed
            WHEN base = 2 THEN coalesce(commission, 0)
            WHEN share IS NOT NULL THEN worth * share * 0.01
            WHEN base IN (0, 1)
                THEN coalesce([x.amount FOR x IN bands IF x.above < worth AND worth <= x.up_to][1],
                    0)
            ELSE 0
        END AS price,
        if(price = 0, 0, round(price * day_rate, 2) * 1000000)::HUGEINT AS n,
        if(price = 0, 1, booking_rate * 10000)::HUGEINT AS d,
        (sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d)))::DECIMAL(30, 0) * 0.01)
            ::DECIMAL(19, 4) AS amount
    FROM priced
), merged AS (
    SELECT ticket_id, fee_concept, amount, first(share ORDER BY line_id) AS share,
        first(if(share IS NULL, NULL, worth) ORDER BY line_id)::DECIMAL(19, 4) AS basis,
        min(line_id) AS line_id, count(*) AS line_count
    FROM converted
    GROUP BY 1, 2, 3
), tendered AS (
    SELECT t.ticket_id, t.currency,
        [c.method FOR c IN o.own_cards IF c.card_number = t.card1.card_number][1]
            IS DISTINCT FROM 'EFE' AND (
                t.method = 'TC'
                OR coalesce(fare_cash, 0) + coalesce(vat_cash, 0) + coalesce(other_cash, 0) = 0
                AND list_sum([fare_credit, vat_credit, other_credit]) <> 0
            ) AS on_credit,
        CASE
            WHEN m.code IS NOT NULL
                THEN [m.code, k.code, if(k.code IS NULL, NULL, t.fee_card.card_number)]
            WHEN own.lodge AND stored_card IS NOT NULL
                THEN [stored_card.method, stored_card.card_type, stored_card.card_number]
            ELSE ['EFE']
        END AS tender,
        [c FOR c IN [implant.cost_center, branch.cost_center, b.department, b.cost_center]
            IF trim(c) <> ''][1] AS fee_cost_center
    FROM tickets t
    JOIN bookings b USING (booking_id)
    LEFT JOIN offices o ON o.office = if(trim(b.implant) <> '', b.implant, b.branch)
    LEFT JOIN offices branch ON branch.office = b.branch
    LEFT JOIN offices implant ON implant.office = b.implant AND implant.parent = b.branch
    LEFT JOIN client_accounts a ON a.client = upper(trim(b.client))
    LEFT JOIN master_data m ON m.kind = 'METHOD' AND m.code = t.fee_method
    LEFT JOIN master_data k ON k.kind = 'CARD' AND k.code = t.fee_card.card_type
    LEFT JOIN master_data own ON own.kind = 'CARD' AND own.code = t.card1.card_type
)
SELECT ticket_id, line_id, line_count, fee_concept, currency, basis, share AS "percent", amount,
    if(on_credit, 0, amount) AS cash, if(on_credit, amount, 0) AS credit,
    tender[1] AS pay_method, tender[2] AS card_type,
    if(length(tender[3]) > 5, right(tender[3], 4), tender[3]) AS card_number,
    fee_cost_center AS cost_center
FROM merged JOIN tendered USING (ticket_id)
