-- Distinct booking users per day from :months months before :as_of to the calendar's end.
-- Users are counted before the calendar is looked at, so one row per day meets it.
WITH counted AS (
    SELECT created_date AS date, COUNT(DISTINCT user_id) AS unique_users
    FROM fact_booking
    WHERE created_date >= add_months(:as_of, -:months)
    GROUP BY created_date
)
SELECT date, unique_users
FROM counted
WHERE date IN (SELECT date FROM dim_date)
ORDER BY date
