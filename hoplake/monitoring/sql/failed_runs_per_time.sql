SELECT execution_date, fail
FROM (${run_outcome_trend})
WHERE fail > 0
ORDER BY execution_date NULLS LAST
LIMIT 50
