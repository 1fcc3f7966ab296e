-- Who needed more than :days days from sign-up to a first booking, at active companies.
-- Bookings shrink to one row per user before anything is joined.
WITH started AS (
    SELECT user_id, MIN(created_date) AS first_day, MIN(company_id) AS employer
    FROM fact_booking
    GROUP BY user_id
), late AS (
    SELECT user_id, employer
    FROM dim_user
    JOIN started ON user_id = userID AND first_day > date_add(created, :days)
)
SELECT user_id, employer AS company_id, company_name
FROM late
JOIN dim_company ON dim_company.company_id = employer
