SELECT id, dag_id, execution_date, state FROM dag_run WHERE state = 'failed'
