SELECT
    execution_date,
    count(*) FILTER (state = 'failed') AS fail,
    count(*) FILTER (state = 'success') AS success
FROM dag_run
GROUP BY execution_date
HAVING fail + success > 0
