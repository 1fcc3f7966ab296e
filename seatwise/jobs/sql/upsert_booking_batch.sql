WITH raw AS (
    SELECT file_name, line_no, line,
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS parts
    FROM upload_lines WHERE line_no > 1 AND line <> ''
), fields AS (
    SELECT file_name, line_no, line, len(parts) AS n_fields,
           list_transform(parts, lambda p: nullif(CASE WHEN len(p) >= 2 AND starts_with(p, '"') AND ends_with(p, '"')
                                              THEN replace(p[2:len(p) - 1], '""', '"') ELSE p END, '')) AS f
    FROM raw
), hdr AS (
    SELECT file_name, len(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)) AS n_header
    FROM upload_lines WHERE line_no = 1
), bl AS (
    SELECT fields.* FROM fields JOIN hdr USING (file_name)
    WHERE ends_with(file_name, '/booking.csv') AND n_fields = n_header
), r AS (SELECT file_name, line_no, f[1] AS user_id, f[2] AS booking_id, f[3] AS created_at, f[4] AS status, f[5] AS checkin_status, f[6] AS booking_start_time, f[7] AS booking_end_time, f[8] AS is_demo FROM bl),
t AS (SELECT file_name, line_no, CASE WHEN regexp_matches(user_id, '^-?[0-9]+$') THEN TRY_CAST(user_id AS BIGINT) END AS user_id, CASE WHEN regexp_matches(booking_id, '^-?[0-9]+$') THEN TRY_CAST(booking_id AS BIGINT) END AS booking_id, CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})? UTC$') THEN TRY_CAST(replace(created_at, ' UTC', '+00') AS TIMESTAMPTZ) END AS created_at, status, checkin_status, CASE WHEN regexp_matches(booking_start_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})? UTC$') THEN TRY_CAST(replace(booking_start_time, ' UTC', '+00') AS TIMESTAMPTZ) END AS booking_start_time, CASE WHEN regexp_matches(booking_end_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})? UTC$') THEN TRY_CAST(replace(booking_end_time, ' UTC', '+00') AS TIMESTAMPTZ) END AS booking_end_time, is_demo FROM r),
acc AS (
    SELECT t.* FROM t JOIN r USING (file_name, line_no)
    WHERE t.user_id IS NOT NULL AND t.booking_id IS NOT NULL
      AND (r.created_at IS NULL OR t.created_at IS NOT NULL)
      AND (r.booking_start_time IS NULL OR t.booking_start_time IS NOT NULL)
      AND (r.booking_end_time IS NULL OR t.booking_end_time IS NOT NULL)
), nb AS (
    SELECT * FROM acc
    QUALIFY row_number() OVER (PARTITION BY user_id, booking_id ORDER BY created_at DESC NULLS LAST, file_name DESC, line_no DESC) = 1
), cb AS (
    SELECT * FROM booking
    WHERE user_id IS NOT NULL AND booking_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, booking_id
        ORDER BY created_at ASC NULLS LAST, status ASC NULLS LAST, checkin_status ASC NULLS LAST,
                 booking_start_time ASC NULLS LAST, booking_end_time ASC NULLS LAST, is_demo ASC NULLS LAST) = 1
)
SELECT CASE WHEN take THEN n_user_id ELSE b_user_id END AS user_id,
       CASE WHEN take THEN n_booking_id ELSE b_booking_id END AS booking_id,
       CASE WHEN take THEN n_created_at ELSE b_created_at END AS created_at,
       CASE WHEN take THEN n_status ELSE b_status END AS status,
       CASE WHEN take THEN n_checkin_status ELSE b_checkin_status END AS checkin_status,
       CASE WHEN take THEN n_booking_start_time ELSE b_booking_start_time END AS booking_start_time,
       CASE WHEN take THEN n_booking_end_time ELSE b_booking_end_time END AS booking_end_time,
       CASE WHEN take THEN n_is_demo ELSE b_is_demo END AS is_demo
FROM (
    SELECT b.user_id AS b_user_id, b.booking_id AS b_booking_id, b.created_at AS b_created_at, b.status AS b_status,
           b.checkin_status AS b_checkin_status, b.booking_start_time AS b_booking_start_time,
           b.booking_end_time AS b_booking_end_time, b.is_demo AS b_is_demo,
           n.user_id AS n_user_id, n.booking_id AS n_booking_id, n.created_at AS n_created_at, n.status AS n_status,
           n.checkin_status AS n_checkin_status, n.booking_start_time AS n_booking_start_time,
           n.booking_end_time AS n_booking_end_time, n.is_demo AS n_is_demo,
           n.user_id IS NOT NULL AND (b.user_id IS NULL OR (n.created_at IS NOT NULL AND (b.created_at IS NULL OR n.created_at >= b.created_at))) AS take
    FROM cb b FULL OUTER JOIN nb n ON b.user_id = n.user_id AND b.booking_id = n.booking_id
)
