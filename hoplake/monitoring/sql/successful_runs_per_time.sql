SELECT execution_date, success FROM (${run_outcome_trend}) WHERE success > 0
