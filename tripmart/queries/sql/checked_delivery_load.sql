WITH offers AS (
    SELECT attempt, count(fare) AS offered_rows, count(*) FILTER (is_orphan) AS orphan_rows, sum(fare) AS fares
    FROM (VALUES (1), (2)) AS attempts(attempt) LEFT JOIN offered_trips USING (attempt)
    GROUP BY attempt
)
SELECT attempt, offered_rows, orphan_rows, orphan_rows = 0 AS accepted,
    kept_rows + if(accepted, offered_rows, 0) AS fact_rows, fact_rows AS distinct_keys,
    (coalesce(kept_fares, 0) + if(accepted, coalesce(fares, 0), 0))::DOUBLE AS revenue
FROM offers, LATERAL (
    SELECT count(*) AS kept_rows, sum(fare_amount) AS kept_fares FROM facts
    WHERE orphan_rows > 0 OR file_month NOT IN (SELECT file_month FROM incoming_trips)
)
