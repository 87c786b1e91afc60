SELECT * EXCLUDE (due_at) FROM sales_with_due_time
