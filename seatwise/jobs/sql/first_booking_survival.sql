-- Per company: users by days until they booked, or until the last day if they haven't; then the running product.
WITH seen AS (
    SELECT user_id, CAST(timezone('UTC', min(created_at)) AS DATE) AS first
    FROM booking
    WHERE booking_id IS NOT NULL AND created_at IS NOT NULL AND user_id IN (SELECT rn FROM users)
    GROUP BY user_id, booking_id
), period AS (SELECT max(first) AS last FROM seen), member AS (
    SELECT rn, company_id, status, demo_user, CAST(timezone('UTC', created_at) AS DATE) AS joined
    FROM users
    QUALIFY row_number() OVER (PARTITION BY rn ORDER BY users.created_at NULLS LAST, company_id NULLS LAST, status NULLS LAST, demo_user NULLS LAST) = 1
), waited AS (
    SELECT company_id, first IS NOT NULL AS booked, greatest(coalesce(first, last) - joined, 0) AS days
    FROM member
    CROSS JOIN period
    LEFT JOIN (SELECT user_id, min(first) AS first FROM seen GROUP BY user_id) ON user_id = rn
    WHERE rn IS NOT NULL AND status = 'active' AND lower(trim(demo_user)) IN ('false', 'f', 'no', 'n', '0') AND company_id IS NOT NULL AND joined <= last
), steps AS (
    SELECT w.company_id, w.days, count(*) AS first_bookings,
           (SELECT count(*) FROM waited o WHERE o.company_id = w.company_id AND o.days >= w.days) AS at_risk
    FROM waited w
    WHERE booked
    GROUP BY w.company_id, w.days
)
SELECT company_id, CAST(days AS INTEGER) AS days, at_risk, first_bookings,
       product(1 - first_bookings / at_risk) OVER (PARTITION BY company_id ORDER BY days) AS waiting_share
FROM steps
