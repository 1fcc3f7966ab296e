WITH cb AS (
    SELECT * FROM booking
    WHERE user_id IS NOT NULL AND booking_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, booking_id
        ORDER BY created_at ASC NULLS LAST, status ASC NULLS LAST, checkin_status ASC NULLS LAST,
                 booking_start_time ASC NULLS LAST, booking_end_time ASC NULLS LAST, is_demo ASC NULLS LAST) = 1
),
cu AS (
    SELECT * FROM users
    WHERE rn IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY rn
        ORDER BY created_at ASC NULLS LAST, company_id ASC NULLS LAST, status ASC NULLS LAST,
                 demo_user ASC NULLS LAST) = 1
),
bu AS (
    SELECT cb.*, cu.company_id FROM cb JOIN cu ON cb.user_id = cu.rn
),
iv AS (
    SELECT user_id, booking_id, company_id, booking_start_time AS s, booking_end_time AS e FROM bu
    WHERE lower(trim(status)) = 'confirmed' AND booking_start_time IS NOT NULL AND booking_end_time IS NOT NULL AND booking_end_time > booking_start_time
)
, g AS (
    SELECT *, CAST(timezone('UTC', s) AS DATE) AS day FROM iv WHERE company_id IS NOT NULL
), ev AS (
    SELECT company_id, day, s AS t, 1 AS delta FROM g UNION ALL SELECT company_id, day, e AS t, -1 AS delta FROM g
), run AS (
    SELECT company_id, day, sum(delta) OVER (PARTITION BY company_id, day ORDER BY t, delta ROWS UNBOUNDED PRECEDING) AS c FROM ev
)
SELECT g2.company_id, g2.day, g2.bookings, CAST(r2.peak AS BIGINT) AS peak
FROM (SELECT company_id, day, CAST(count(*) AS BIGINT) AS bookings FROM g GROUP BY 1, 2) g2
JOIN (SELECT company_id, day, max(c) AS peak FROM run GROUP BY 1, 2) r2 USING (company_id, day)
