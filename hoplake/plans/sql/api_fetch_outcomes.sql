SELECT run_date, url, attempts, status, outcome FROM (${fetched_pages})
