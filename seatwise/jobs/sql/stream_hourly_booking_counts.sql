SELECT date_trunc('hour', timezone('UTC', created_at)) AS window_start, CAST(count(*) AS BIGINT) AS bookings
FROM (SELECT DISTINCT * FROM booking WHERE user_id IS NOT NULL AND booking_id IS NOT NULL AND created_at IS NOT NULL)
GROUP BY 1
