WITH teams AS (
    SELECT
        dag_id,
        list_distinct([nullif(trim(team, ' '), '') FOR team IN string_split(owners, ',')]) AS names
    FROM dag
),
ownership AS (SELECT dag_id, unnest(if(len(names) > 0, names, [NULL])) AS owner FROM teams)
SELECT
    owner,
    count(DISTINCT dag_id) AS workflows,
    count(*) FILTER (state IN ('success', 'failed')) AS finished,
    count(*) FILTER (state = 'failed') AS failed,
    failed / nullif(finished, 0) AS fail_rate
FROM ownership LEFT JOIN dag_run USING (dag_id)
GROUP BY owner
