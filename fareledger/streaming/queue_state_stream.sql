WITH entries AS (SELECT *, count(*) AS copies FROM billing_queue GROUP BY ALL)
SELECT booking_id, (sum(copies) OVER booking)::BIGINT AS deliveries,
    count(*) OVER booking AS entries,
    min(queued_at) OVER booking AS first_at, queued_at AS last_at, branch, implant, file_name
FROM entries
WINDOW booking AS (PARTITION BY booking_id)
QUALIFY row_number() OVER (
    booking ORDER BY queued_at DESC, file_name DESC NULLS LAST, branch DESC NULLS LAST,
        implant DESC NULLS LAST
) = 1
