SELECT dayofweek, hour, count(*) AS trips FROM derive_trip_columns WHERE hour IS NOT NULL GROUP BY ALL
