SELECT
    nullif(country, '') AS country,
    state,
    count(*) FILTER (brewery_type = 'micro') AS micro,
    count(*) FILTER (brewery_type = 'nano') AS nano,
    count(*) FILTER (brewery_type = 'regional') AS regional,
    count(*) FILTER (brewery_type = 'large') AS large,
    count(*) FILTER (brewery_type = 'brewpub') AS brewpub,
    count(*) FILTER (brewery_type = 'taproom') AS taproom,
    count(*) FILTER (brewery_type = 'bar') AS bar,
    count(*) FILTER (brewery_type = 'contract') AS contract,
    count(*) FILTER (brewery_type = 'proprietor') AS proprietor,
    count(*) FILTER (brewery_type = 'planning') AS planning,
    count(*) FILTER (brewery_type = 'closed') AS closed,
    count(*) - micro - nano - regional - large - brewpub - taproom - bar - contract - proprietor
        - planning - closed AS other_types,
    count(*) AS total
FROM brewery_records
GROUP BY 1, 2
