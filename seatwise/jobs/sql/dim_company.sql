WITH cc AS (
    SELECT * FROM company
    WHERE company_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY company_id, company_name
        ORDER BY created_at ASC NULLS LAST, status ASC NULLS LAST) = 1
),
ct AS (SELECT *, CAST(timezone('UTC', created_at) AS DATE) AS created_date FROM cc),
dc AS (SELECT company_id, company_name, created_date FROM ct WHERE status = 'active')
SELECT * FROM dc
