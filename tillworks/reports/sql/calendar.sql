SELECT unnest(range($cutoff, $as_of, INTERVAL 1 DAY))::DATE AS calendar_date
