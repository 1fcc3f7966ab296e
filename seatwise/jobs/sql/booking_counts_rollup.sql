WITH cb AS (
    SELECT * FROM booking
    WHERE user_id IS NOT NULL AND booking_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, booking_id
        ORDER BY created_at ASC NULLS LAST, status ASC NULLS LAST, checkin_status ASC NULLS LAST,
                 booking_start_time ASC NULLS LAST, booking_end_time ASC NULLS LAST, is_demo ASC NULLS LAST) = 1
),
cu AS (
    SELECT * FROM users
    WHERE rn IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY rn
        ORDER BY created_at ASC NULLS LAST, company_id ASC NULLS LAST, status ASC NULLS LAST,
                 demo_user ASC NULLS LAST) = 1
),
tb AS (
    SELECT user_id, booking_id, status, checkin_status, is_demo,
           CAST(timezone('UTC', created_at) AS DATE) AS created_date,
           CAST(timezone('UTC', booking_start_time) AS DATE) AS booking_start_date,
           CAST(timezone('UTC', booking_end_time) AS DATE) AS booking_end_date
    FROM cb
),
ut AS (
    SELECT rn, company_id, status, demo_user, rn AS "userID", CAST(timezone('UTC', created_at) AS DATE) AS created FROM cu
),
ds AS (
    SELECT status AS status_name, row_number() OVER (ORDER BY status ASC NULLS LAST) AS "status_ID"
    FROM (SELECT DISTINCT status FROM cb)
),
dck AS (
    SELECT checkin_status AS checkingstatus_name,
           row_number() OVER (ORDER BY checkin_status ASC NULLS LAST) AS "checkingstatus_ID"
    FROM (SELECT DISTINCT checkin_status FROM cb)
),
keyed AS (
    SELECT tb.user_id, tb.booking_id, tb.status AS status_name, tb.checkin_status, tb.is_demo,
           tb.created_date, tb.booking_start_date, tb.booking_end_date, ds."status_ID", dck."checkingstatus_ID"
    FROM tb LEFT JOIN ds ON tb.status = ds.status_name
            LEFT JOIN dck ON tb.checkin_status = dck.checkingstatus_name
),
f AS (
    SELECT k.user_id, u.company_id, k.booking_id, k."checkingstatus_ID" AS checkingstatus_id, u.status,
           k.created_date, k.booking_start_date, k.booking_end_date, k.status_name AS booking_status,
           k."status_ID" AS status_id
    FROM keyed k JOIN ut u ON k.user_id = u."userID"
)
SELECT CAST(grouping(company_id) + grouping(booking_month) + grouping(booking_status) AS INTEGER) AS grouping_level,
       company_id, booking_month, booking_status AS status, CAST(count(*) AS BIGINT) AS booking_count
FROM (SELECT company_id, CAST(date_trunc('month', created_date) AS DATE) AS booking_month, booking_status FROM f)
GROUP BY ROLLUP (company_id, booking_month, booking_status)
