SELECT user_id, booking_id, CAST(count(*) AS BIGINT) AS count FROM booking GROUP BY 1, 2 HAVING count(*) > 1
