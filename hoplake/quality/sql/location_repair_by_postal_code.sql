SELECT
    id, country, postal_code,
    coalesce(best.state, record.state) AS state,
    coalesce(best.city, record.city) AS city,
    best.state IS NOT NULL AS repaired
FROM (SELECT * FROM brewery_records WHERE state IS NULL OR city IS NULL) AS record
LEFT JOIN LATERAL (
    SELECT donor.state, donor.city
    FROM brewery_records AS donor
    WHERE donor.country = record.country AND donor.postal_code = record.postal_code
        AND '' NOT IN (donor.country, donor.postal_code, donor.state, donor.city)
        AND donor.state = coalesce(record.state, donor.state)
        AND donor.city = coalesce(record.city, donor.city)
    GROUP BY donor.state, donor.city
    ORDER BY count(*) DESC, donor.state, donor.city
    LIMIT 1
) AS best ON true
