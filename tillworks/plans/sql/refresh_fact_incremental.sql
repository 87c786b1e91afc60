SELECT
    * EXCLUDE (due_at),
    CASE
        WHEN due_at < '2025-05-01' THEN DATE '2025-05-01'
        WHEN due_at < '2025-06-01' THEN DATE '2025-06-01'
        ELSE DATE '2025-07-01'
    END AS loaded_as_of
FROM sales_with_due_time
