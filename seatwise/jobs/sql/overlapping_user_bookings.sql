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
, pairs AS (
    SELECT a.user_id, a.booking_id AS x, b.booking_id AS y FROM iv a JOIN iv b
    ON a.user_id = b.user_id AND a.booking_id < b.booking_id AND a.s < b.e AND b.s < a.e
)
SELECT user_id, CAST(count(*) AS BIGINT) AS overlapping_pairs,
       CAST((SELECT count(*) FROM (SELECT x FROM pairs p2 WHERE p2.user_id = pairs.user_id UNION SELECT y FROM pairs p3 WHERE p3.user_id = pairs.user_id)) AS BIGINT) AS bookings_involved
FROM pairs GROUP BY user_id
