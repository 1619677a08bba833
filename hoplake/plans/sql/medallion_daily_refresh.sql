SELECT * EXCLUDE (run_date)
FROM (${medallion_restart})
QUALIFY run_date = max(run_date) OVER ()
