SELECT 'dim_zone' AS dimension, zone_id AS id, zone AS label, borough, service_zone FROM zones
UNION ALL SELECT 'dim_vendor', vendor_id, vendor_name, NULL, NULL FROM vendor_codes
UNION ALL SELECT 'dim_payment', payment_type_id, payment_desc, NULL, NULL FROM payment_codes
UNION ALL SELECT 'dim_ratecode', ratecode_id, ratecode_desc, NULL, NULL FROM rate_codes
