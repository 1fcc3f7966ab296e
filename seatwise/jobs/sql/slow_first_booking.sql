-- Members with a booking later than 30 days after they signed up, and none before that.
WITH member AS (
    SELECT rn, company_id, status, demo_user, CAST(timezone('UTC', created_at) AS DATE) + 30 AS deadline
    FROM users
    QUALIFY row_number() OVER (PARTITION BY rn ORDER BY users.created_at NULLS LAST, company_id NULLS LAST, status NULLS LAST, demo_user NULLS LAST) = 1
), employer AS (
    SELECT company_id, company_name, status
    FROM company
    QUALIFY row_number() OVER (PARTITION BY company_id, company_name ORDER BY created_at NULLS LAST, status NULLS LAST) = 1
), late AS (
    SELECT rn, company_id
    FROM member m
    WHERE status = 'active' AND lower(trim(demo_user)) IN ('false', 'f', 'no', 'n', '0')
      AND EXISTS (FROM booking b WHERE b.user_id = m.rn AND booking_id IS NOT NULL AND CAST(timezone('UTC', b.created_at) AS DATE) > deadline)
      AND NOT EXISTS (FROM booking b WHERE b.user_id = m.rn AND booking_id IS NOT NULL AND CAST(timezone('UTC', b.created_at) AS DATE) <= deadline)
)
SELECT rn AS user_id, company_id, company_name
FROM late JOIN employer USING (company_id)
WHERE employer.status = 'active'
