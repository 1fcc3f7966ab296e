-- Bookings created in the forward seven-day window [d, d + 6] for each start day d in
-- [:start_date, :end_date] whose window end is a calendar date. Daily counts summed over
-- a range frame on the day number (no range join).
WITH daily AS (
    SELECT created_date AS date, COUNT(booking_id) AS n
    FROM fact_booking
    WHERE created_date BETWEEN :start_date AND date_add(:end_date, 6)
    GROUP BY created_date
), framed AS (
    SELECT d.date,
           SUM(COALESCE(daily.n, 0)) OVER (ORDER BY unix_date(d.date) RANGE BETWEEN CURRENT ROW AND 6 FOLLOWING) AS booking_count
    FROM dim_date d
    LEFT JOIN daily ON d.date = daily.date
    WHERE d.date BETWEEN :start_date AND date_add(:end_date, 6)
)
SELECT f.date AS start_date, e.date AS end_date, CAST(f.booking_count AS BIGINT) AS booking_count
FROM framed f
JOIN dim_date e ON e.date = date_add(f.date, 6)
WHERE f.date BETWEEN :start_date AND :end_date
ORDER BY start_date
