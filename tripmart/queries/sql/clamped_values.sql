SELECT column_name, least(greatest(number, lowest), highest) AS value, count(*) AS occurrences
FROM trip_cells
JOIN (VALUES ('fare_amount', -50, 200), ('tip_amount', -5, 50), ('trip_distance', -5, 100))
    AS ranges(column_name, lowest, highest) USING (column_name)
WHERE number IS NOT NULL
GROUP BY ALL
