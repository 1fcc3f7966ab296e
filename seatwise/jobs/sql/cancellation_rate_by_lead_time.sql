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
)
, l AS (
    SELECT date_diff('day', CAST(timezone('UTC', created_at) AS DATE), CAST(timezone('UTC', booking_start_time) AS DATE)) AS days,
           lower(trim(status)) IN ('cancelled', 'released') AS withdrawn
    FROM bu WHERE created_at IS NOT NULL AND booking_start_time IS NOT NULL
)
SELECT CASE WHEN days < 0 THEN 'before_creation' WHEN days = 0 THEN '0_same_day' WHEN days <= 2 THEN '1_within_2_days'
            WHEN days <= 7 THEN '2_within_week' WHEN days <= 14 THEN '3_within_2_weeks' ELSE '4_later' END AS lead_bucket,
       CAST(count(*) AS BIGINT) AS bookings,
       CAST(count(*) FILTER (WHERE coalesce(withdrawn, false)) AS BIGINT) AS withdrawn,
       count(*) FILTER (WHERE coalesce(withdrawn, false)) / count(*) AS withdrawn_rate
FROM l GROUP BY 1
