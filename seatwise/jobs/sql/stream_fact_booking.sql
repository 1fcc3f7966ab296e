-- Each booking's and each user's first row, matched by user.
WITH b AS (
    SELECT * FROM booking WHERE user_id IS NOT NULL AND booking_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, booking_id ORDER BY created_at NULLS LAST, status NULLS LAST, checkin_status NULLS LAST, booking_start_time NULLS LAST, booking_end_time NULLS LAST, is_demo NULLS LAST) = 1
), u AS (
    SELECT * FROM users WHERE rn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rn ORDER BY created_at NULLS LAST, company_id NULLS LAST, status NULLS LAST, demo_user NULLS LAST) = 1
)
SELECT user_id, company_id, booking_id, b.status,
       CAST(timezone('UTC', b.created_at) AS DATE) AS created_date,
       CAST(timezone('UTC', booking_start_time) AS DATE) AS booking_start_date,
       CAST(timezone('UTC', booking_end_time) AS DATE) AS booking_end_date
FROM b JOIN u ON user_id = rn
