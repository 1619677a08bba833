SELECT dag_id, max(execution_date) AS exec_date FROM dag_run GROUP BY ALL
