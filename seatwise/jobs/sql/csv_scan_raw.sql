WITH raw AS (
    SELECT file_name, line_no, line,
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS parts
    FROM upload_lines WHERE line_no > 1 AND line <> ''
), fields AS (
    SELECT file_name, line_no, line, len(parts) AS n_fields,
           list_transform(parts, lambda p: nullif(CASE WHEN len(p) >= 2 AND starts_with(p, '"') AND ends_with(p, '"')
                                              THEN replace(p[2:len(p) - 1], '""', '"') ELSE p END, '')) AS f
    FROM raw
)
SELECT file_name, line_no, f[1] AS user_id, f[2] AS booking_id, f[3] AS created_at, f[4] AS status, f[5] AS checkin_status, f[6] AS booking_start_time, f[7] AS booking_end_time, f[8] AS is_demo FROM fields WHERE ends_with(file_name, '/booking.csv')
