WITH cc AS (
    SELECT * FROM company
    WHERE company_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY company_id, company_name
        ORDER BY created_at ASC NULLS LAST, status ASC NULLS LAST) = 1
)
SELECT * FROM cc
