WITH raw AS (
    SELECT file_name, line_no, line,
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS parts
    FROM upload_lines WHERE line_no > 1 AND line <> ''
), fields AS (
    SELECT file_name, line_no, line, len(parts) AS n_fields,
           list_transform(parts, lambda p: nullif(CASE WHEN len(p) >= 2 AND starts_with(p, '"') AND ends_with(p, '"')
                                              THEN replace(p[2:len(p) - 1], '""', '"') ELSE p END, '')) AS f
    FROM raw
), r AS (SELECT file_name, line_no, f[1] AS user_id, f[2] AS booking_id, f[3] AS created_at, f[4] AS status, f[5] AS checkin_status, f[6] AS booking_start_time, f[7] AS booking_end_time, f[8] AS is_demo FROM fields WHERE ends_with(file_name, '/booking.csv'))
SELECT 'user_id' AS column_name, 'bigint' AS declared_type, CAST(count(user_id) AS BIGINT) AS non_null_count, CAST(count(*) FILTER (WHERE user_id IS NOT NULL AND (CASE WHEN regexp_matches(user_id, '^-?[0-9]+$') THEN TRY_CAST(user_id AS BIGINT) END) IS NULL) AS BIGINT) AS invalid_count FROM r
UNION ALL
SELECT 'booking_id' AS column_name, 'bigint' AS declared_type, CAST(count(booking_id) AS BIGINT) AS non_null_count, CAST(count(*) FILTER (WHERE booking_id IS NOT NULL AND (CASE WHEN regexp_matches(booking_id, '^-?[0-9]+$') THEN TRY_CAST(booking_id AS BIGINT) END) IS NULL) AS BIGINT) AS invalid_count FROM r
UNION ALL
SELECT 'created_at' AS column_name, 'timestamp' AS declared_type, CAST(count(created_at) AS BIGINT) AS non_null_count, CAST(count(*) FILTER (WHERE created_at IS NOT NULL AND (CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})? UTC$') THEN TRY_CAST(replace(created_at, ' UTC', '+00') AS TIMESTAMPTZ) END) IS NULL) AS BIGINT) AS invalid_count FROM r
UNION ALL
SELECT 'status' AS column_name, 'string' AS declared_type, CAST(count(status) AS BIGINT) AS non_null_count, CAST(count(*) FILTER (WHERE false) AS BIGINT) AS invalid_count FROM r
UNION ALL
SELECT 'checkin_status' AS column_name, 'string' AS declared_type, CAST(count(checkin_status) AS BIGINT) AS non_null_count, CAST(count(*) FILTER (WHERE false) AS BIGINT) AS invalid_count FROM r
UNION ALL
SELECT 'booking_start_time' AS column_name, 'timestamp' AS declared_type, CAST(count(booking_start_time) AS BIGINT) AS non_null_count, CAST(count(*) FILTER (WHERE booking_start_time IS NOT NULL AND (CASE WHEN regexp_matches(booking_start_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})? UTC$') THEN TRY_CAST(replace(booking_start_time, ' UTC', '+00') AS TIMESTAMPTZ) END) IS NULL) AS BIGINT) AS invalid_count FROM r
UNION ALL
SELECT 'booking_end_time' AS column_name, 'timestamp' AS declared_type, CAST(count(booking_end_time) AS BIGINT) AS non_null_count, CAST(count(*) FILTER (WHERE booking_end_time IS NOT NULL AND (CASE WHEN regexp_matches(booking_end_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})? UTC$') THEN TRY_CAST(replace(booking_end_time, ' UTC', '+00') AS TIMESTAMPTZ) END) IS NULL) AS BIGINT) AS invalid_count FROM r
UNION ALL
SELECT 'is_demo' AS column_name, 'string' AS declared_type, CAST(count(is_demo) AS BIGINT) AS non_null_count, CAST(count(*) FILTER (WHERE false) AS BIGINT) AS invalid_count FROM r
