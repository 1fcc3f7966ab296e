SELECT 'booking' AS table_name, 'user_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_count FROM booking
UNION ALL
SELECT 'booking' AS table_name, 'booking_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE booking_id IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT booking_id) AS BIGINT) AS distinct_count FROM booking
UNION ALL
SELECT 'booking' AS table_name, 'created_at' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT created_at) AS BIGINT) AS distinct_count FROM booking
UNION ALL
SELECT 'booking' AS table_name, 'status' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT status) AS BIGINT) AS distinct_count FROM booking
UNION ALL
SELECT 'booking' AS table_name, 'checkin_status' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE checkin_status IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT checkin_status) AS BIGINT) AS distinct_count FROM booking
UNION ALL
SELECT 'booking' AS table_name, 'booking_start_time' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE booking_start_time IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT booking_start_time) AS BIGINT) AS distinct_count FROM booking
UNION ALL
SELECT 'booking' AS table_name, 'booking_end_time' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE booking_end_time IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT booking_end_time) AS BIGINT) AS distinct_count FROM booking
UNION ALL
SELECT 'booking' AS table_name, 'is_demo' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE is_demo IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT is_demo) AS BIGINT) AS distinct_count FROM booking
UNION ALL
SELECT 'company' AS table_name, 'company_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE company_id IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT company_id) AS BIGINT) AS distinct_count FROM company
UNION ALL
SELECT 'company' AS table_name, 'status' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT status) AS BIGINT) AS distinct_count FROM company
UNION ALL
SELECT 'company' AS table_name, 'created_at' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT created_at) AS BIGINT) AS distinct_count FROM company
UNION ALL
SELECT 'company' AS table_name, 'company_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE company_name IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT company_name) AS BIGINT) AS distinct_count FROM company
UNION ALL
SELECT 'users' AS table_name, 'rn' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE rn IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT rn) AS BIGINT) AS distinct_count FROM users
UNION ALL
SELECT 'users' AS table_name, 'created_at' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT created_at) AS BIGINT) AS distinct_count FROM users
UNION ALL
SELECT 'users' AS table_name, 'company_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE company_id IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT company_id) AS BIGINT) AS distinct_count FROM users
UNION ALL
SELECT 'users' AS table_name, 'status' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT status) AS BIGINT) AS distinct_count FROM users
UNION ALL
SELECT 'users' AS table_name, 'demo_user' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE demo_user IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT demo_user) AS BIGINT) AS distinct_count FROM users
