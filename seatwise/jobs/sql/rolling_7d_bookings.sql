-- Every day of March 2023 asks for the bookings made on it and on the six days after it.
WITH made AS (
    SELECT CAST(timezone('UTC', min(created_at)) AS DATE) AS day
    FROM booking
    WHERE booking_id IS NOT NULL AND user_id IN (SELECT rn FROM users)
    GROUP BY user_id, booking_id
), march AS (SELECT unnest(range(DATE '2023-03-01', DATE '2023-04-01', INTERVAL 1 DAY))::DATE AS start_date)
SELECT start_date, start_date + 6 AS end_date,
       (SELECT count(*) FROM made WHERE day - start_date BETWEEN 0 AND 6) AS booking_count
FROM march
ORDER BY start_date
