SELECT key_name, key_value, count(*) AS trips
FROM (
    SELECT 'vendorid' AS key_name, vendorid AS key_value FROM clean_trips_export ANTI JOIN vendor_codes
        ON vendorid = vendor_id
    UNION ALL SELECT 'pulocationid', pulocationid FROM clean_trips_export ANTI JOIN zones ON pulocationid = zone_id
    UNION ALL SELECT 'dolocationid', dolocationid FROM clean_trips_export ANTI JOIN zones ON dolocationid = zone_id
    UNION ALL SELECT 'ratecodeid', trunc(ratecodeid)::BIGINT
    FROM clean_trips_export ANTI JOIN rate_codes ON trunc(ratecodeid) = ratecode_id
    UNION ALL SELECT 'payment_type', payment_type FROM clean_trips_export ANTI JOIN payment_codes
        ON payment_type = payment_type_id
)
WHERE key_value IS NOT NULL
GROUP BY ALL
