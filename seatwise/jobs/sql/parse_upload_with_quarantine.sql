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
), j AS (
    SELECT fields.*, hdr.n_header,
           CASE WHEN ends_with(fields.file_name, '/company.csv') THEN 'company'
                WHEN ends_with(fields.file_name, '/users.csv') THEN 'users' ELSE 'booking' END AS kind
    FROM fields LEFT JOIN hdr USING (file_name)
), v AS (
    SELECT file_name, line_no,
        CASE
          WHEN n_header IS NULL OR n_fields <> n_header THEN 'field_count'
          WHEN kind = 'company' AND (CASE WHEN regexp_matches(f[1], '^-?[0-9]+$') THEN TRY_CAST(f[1] AS BIGINT) END) IS NULL THEN 'bad_key'
          WHEN kind = 'users' AND (CASE WHEN regexp_matches(f[1], '^-?[0-9]+$') THEN TRY_CAST(f[1] AS BIGINT) END) IS NULL THEN 'bad_key'
          WHEN kind = 'booking' AND ((CASE WHEN regexp_matches(f[1], '^-?[0-9]+$') THEN TRY_CAST(f[1] AS BIGINT) END) IS NULL OR (CASE WHEN regexp_matches(f[2], '^-?[0-9]+$') THEN TRY_CAST(f[2] AS BIGINT) END) IS NULL) THEN 'bad_key'
          WHEN kind = 'company' AND f[3] IS NOT NULL AND (CASE WHEN regexp_matches(f[3], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})? UTC$') THEN TRY_CAST(replace(f[3], ' UTC', '+00') AS TIMESTAMPTZ) END) IS NULL THEN 'bad_value'
          WHEN kind = 'users' AND ((f[2] IS NOT NULL AND (CASE WHEN regexp_matches(f[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})? UTC$') THEN TRY_CAST(replace(f[2], ' UTC', '+00') AS TIMESTAMPTZ) END) IS NULL) OR (f[3] IS NOT NULL AND (CASE WHEN regexp_matches(f[3], '^-?[0-9]+$') THEN TRY_CAST(f[3] AS BIGINT) END) IS NULL)) THEN 'bad_value'
          WHEN kind = 'booking' AND ((f[3] IS NOT NULL AND (CASE WHEN regexp_matches(f[3], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})? UTC$') THEN TRY_CAST(replace(f[3], ' UTC', '+00') AS TIMESTAMPTZ) END) IS NULL) OR (f[6] IS NOT NULL AND (CASE WHEN regexp_matches(f[6], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})? UTC$') THEN TRY_CAST(replace(f[6], ' UTC', '+00') AS TIMESTAMPTZ) END) IS NULL) OR (f[7] IS NOT NULL AND (CASE WHEN regexp_matches(f[7], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})? UTC$') THEN TRY_CAST(replace(f[7], ' UTC', '+00') AS TIMESTAMPTZ) END) IS NULL)) THEN 'bad_value'
        END AS reason
    FROM j
)
SELECT file_name, line_no, reason IS NULL AS accepted, reason FROM v
