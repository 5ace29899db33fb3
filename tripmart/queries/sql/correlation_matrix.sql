WITH cells AS MATERIALIZED (FROM complete_cells), places AS (
    SELECT unnest(range(9)) AS place, unnest(['fare_amount', 'tip_amount', 'trip_distance', 'passenger_count', 'extra',
        'mta_tax', 'tolls_amount', 'total_amount', 'congestion_surcharge']) AS name
)
SELECT later.name AS column_a, earlier.name AS column_b, coalesce(pairs, 0) AS row_count, correlation
FROM places AS later JOIN places AS earlier ON later.place > earlier.place
LEFT JOIN (
    SELECT a.place AS place_a, b.place AS place_b, count(*) AS pairs,
        if(min(a.number) < max(a.number) AND min(b.number) < max(b.number), corr(a.number, b.number),
            NULL) AS correlation
    FROM cells AS a JOIN cells AS b USING (row_id)
    GROUP BY a.place, b.place
) ON place_a = later.place AND place_b = earlier.place
