SELECT model, column_name, key_value, count(*) AS occurrences
FROM model_keys
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
