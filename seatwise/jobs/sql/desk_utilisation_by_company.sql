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
bu AS (
    SELECT cb.*, cu.company_id FROM cb JOIN cu ON cb.user_id = cu.rn
),
iv AS (
    SELECT user_id, booking_id, company_id, booking_start_time AS s, booking_end_time AS e FROM bu
    WHERE lower(trim(status)) = 'confirmed' AND booking_start_time IS NOT NULL AND booking_end_time IS NOT NULL AND booking_end_time > booking_start_time
),
w AS (
    SELECT company_id, timezone('UTC', s) AS s, timezone('UTC', e) AS e,
           unnest(generate_series(date_trunc('week', timezone('UTC', s)), timezone('UTC', e) - INTERVAL 1 MICROSECOND, INTERVAL 7 DAYS)) AS monday
    FROM iv WHERE company_id IS NOT NULL
),
p AS (
    SELECT company_id, CAST(monday AS DATE) AS week_start,
           sum(epoch_us(least(e, monday + INTERVAL 7 DAYS)) - epoch_us(greatest(s, monday))) / 3600000000.0 AS desk_hours
    FROM w GROUP BY 1, 2
)
SELECT *, desk_hours / max(desk_hours) OVER (PARTITION BY company_id) AS peak_share FROM p
