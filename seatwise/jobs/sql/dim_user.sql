WITH cu AS (
    SELECT * FROM users
    WHERE rn IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY rn
        ORDER BY created_at ASC NULLS LAST, company_id ASC NULLS LAST, status ASC NULLS LAST,
                 demo_user ASC NULLS LAST) = 1
),
ut AS (
    SELECT rn, company_id, status, demo_user, rn AS "userID", CAST(timezone('UTC', created_at) AS DATE) AS created FROM cu
),
du AS (
    SELECT "userID", company_id, created FROM ut
    WHERE status = 'active' AND lower(trim(demo_user)) IN ('false', 'f', 'no', 'n', '0')
)
SELECT * FROM du
