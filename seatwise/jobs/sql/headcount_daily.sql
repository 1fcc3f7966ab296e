-- People are counted as distinct (day, user) pairs; a booking belongs to the day of its earliest row.
WITH seen AS (
    SELECT DISTINCT user_id, CAST(timezone('UTC', min(created_at)) AS DATE) AS day
    FROM booking
    WHERE booking_id IS NOT NULL AND user_id IN (SELECT rn FROM users)
    GROUP BY user_id, booking_id
)
SELECT day AS date, count(*) AS unique_users
FROM seen
WHERE day BETWEEN DATE '2022-11-30' AND DATE '2023-05-30'
GROUP BY day
ORDER BY day
