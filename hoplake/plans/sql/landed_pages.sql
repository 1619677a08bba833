-- The pages of the dates on which every request succeeded.
SELECT run_date, url, payload
FROM (${fetched_pages})
QUALIFY bool_and(outcome = 'fetched') OVER (PARTITION BY run_date)
