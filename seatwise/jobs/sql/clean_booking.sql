WITH cb AS (
    SELECT * FROM booking
    WHERE user_id IS NOT NULL AND booking_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, booking_id
        ORDER BY created_at ASC NULLS LAST, status ASC NULLS LAST, checkin_status ASC NULLS LAST,
                 booking_start_time ASC NULLS LAST, booking_end_time ASC NULLS LAST, is_demo ASC NULLS LAST) = 1
)
SELECT * FROM cb
