SELECT CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS user_id, CAST(count(*) FILTER (WHERE booking_id IS NULL) AS BIGINT) AS booking_id, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS created_at, CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS status, CAST(count(*) FILTER (WHERE checkin_status IS NULL) AS BIGINT) AS checkin_status, CAST(count(*) FILTER (WHERE booking_start_time IS NULL) AS BIGINT) AS booking_start_time, CAST(count(*) FILTER (WHERE booking_end_time IS NULL) AS BIGINT) AS booking_end_time, CAST(count(*) FILTER (WHERE is_demo IS NULL) AS BIGINT) AS is_demo FROM booking
