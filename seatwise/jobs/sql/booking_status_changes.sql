-- Every version of a booking looks back at the one before it.
WITH version AS (
    SELECT user_id, booking_id, created_at, min(lower(trim(status))) AS status
    FROM booking
    WHERE user_id IS NOT NULL AND booking_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
), step AS (
    SELECT *, lag(status) OVER w AS before, (epoch_us(created_at) - epoch_us(lag(created_at) OVER w)) / 3.6e9 AS hours
    FROM version
    WINDOW w AS (PARTITION BY user_id, booking_id ORDER BY created_at)
)
SELECT before AS from_status, status AS to_status, count(*) AS changes, count(DISTINCT (user_id, booking_id)) AS bookings,
       quantile_disc(hours, 0.5) AS median_hours
FROM step
WHERE hours IS NOT NULL AND before IS DISTINCT FROM status
GROUP BY ALL
