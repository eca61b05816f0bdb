WITH RECURSIVE contacts AS MATERIALIZED (
    SELECT client, nullif(lower(trim(email)), '') AS email,
        nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone
    FROM client_accounts
), booked AS (
    SELECT x.client AS a, y.client AS b
    FROM bookings k
    JOIN contacts x ON x.client = upper(trim(k.client))
    JOIN contacts y ON y.client = upper(trim(k.client_tax_id))
), neighbours AS MATERIALIZED (
    SELECT x.client AS a, y.client AS b FROM contacts x JOIN contacts y USING (email)
    UNION SELECT x.client, y.client FROM contacts x JOIN contacts y USING (phone)
    UNION SELECT a, b FROM booked
    UNION SELECT b, a FROM booked
), reached AS (
    SELECT client, client AS origin FROM contacts
    UNION
    SELECT n.b, r.origin FROM reached r JOIN neighbours n ON n.a = r.client WHERE r.origin < n.b
), members AS (SELECT client, min(origin) AS group_client FROM reached GROUP BY client)
SELECT client, group_client, count(*) OVER firm AS group_size,
    (sum(coalesce(profile.balance, 0)) OVER firm)::DECIMAL(29, 4) AS group_balance
FROM members JOIN client_accounts USING (client)
WINDOW firm AS (PARTITION BY group_client)
