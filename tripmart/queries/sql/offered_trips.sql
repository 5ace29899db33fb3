-- The delivery's clean trips as attempt 1, and those of them with valid keys as attempt 2.
SELECT attempt, fare_amount::VARCHAR::DECIMAL(10, 2) AS fare,
    (vendorid NOT IN (SELECT vendor_id FROM vendor_codes)
        OR pulocationid NOT IN (SELECT zone_id FROM zones)
        OR dolocationid NOT IN (SELECT zone_id FROM zones)
        OR payment_type NOT IN (SELECT payment_type_id FROM payment_codes)
        OR trunc(ratecodeid) NOT IN (SELECT ratecode_id FROM rate_codes)) IS TRUE AS is_orphan
FROM (SELECT *, unnest(if(len(key_faults) = 0, [1, 2], [1])) AS attempt FROM checked_trips)
WHERE origin = 'incoming_trips' AND len(cleaning_faults) = 0
