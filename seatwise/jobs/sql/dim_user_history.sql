WITH s AS (
    SELECT rn, created_at, company_id, status, demo_user FROM users WHERE rn IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rn, created_at ORDER BY company_id NULLS LAST, status NULLS LAST, demo_user NULLS LAST) = 1
),
v AS (
    SELECT * FROM s
    WINDOW t AS (PARTITION BY rn ORDER BY created_at)
    QUALIFY row_number() OVER t = 1 OR company_id IS DISTINCT FROM lag(company_id) OVER t
         OR status IS DISTINCT FROM lag(status) OVER t OR demo_user IS DISTINCT FROM lag(demo_user) OVER t
),
h AS (
    SELECT rn, company_id, status, demo_user, created_at AS valid_from, lead(created_at) OVER (PARTITION BY rn ORDER BY created_at) AS valid_to FROM v
)
SELECT *, valid_to IS NULL AS is_current FROM h
