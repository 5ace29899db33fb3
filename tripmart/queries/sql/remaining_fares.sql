-- The fares that each repetition of the outlier test starts with, for as long as the one before removed any.
SELECT 1 AS round_no, fare_amount::DOUBLE AS fare FROM facts
UNION ALL
SELECT round_no + 1, fare
FROM (
    SELECT *, bool_or(outlying) OVER () AS any_outlying
    FROM (SELECT *, abs(fare - avg(fare) OVER ()) > 3 * nullif(stddev_samp(fare) OVER (), 0) AS outlying
    FROM remaining_fares)
)
WHERE any_outlying AND NOT outlying
