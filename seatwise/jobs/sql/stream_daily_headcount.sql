SELECT CAST(timezone('UTC', created_at) AS DATE) AS date, CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users
FROM booking WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1
