WITH cc AS (
    SELECT * FROM company
    WHERE company_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY company_id, company_name
        ORDER BY created_at ASC NULLS LAST, status ASC NULLS LAST) = 1
)
SELECT company_id, CAST(count(DISTINCT company_name) AS BIGINT) AS name_count, list_sort(list(DISTINCT company_name)) AS names
FROM cc WHERE company_name IS NOT NULL GROUP BY company_id HAVING count(DISTINCT company_name) >= 2
