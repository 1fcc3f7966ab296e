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
SELECT company_id, CAST(count(*) AS BIGINT) AS bookings,
       avg((epoch_us(booking_start_time) - epoch_us(created_at)) / 3600000000.0) AS avg_lead_hours,
       avg(CASE WHEN CAST(timezone('UTC', created_at) AS DATE) = CAST(timezone('UTC', booking_start_time) AS DATE) THEN 1.0 ELSE 0.0 END) AS same_day_share
FROM bu WHERE company_id IS NOT NULL AND created_at IS NOT NULL AND booking_start_time IS NOT NULL
GROUP BY 1
