SELECT line_no, 'field_count' AS violation, NULL::BIGINT AS zone_id, field_count AS found
FROM zone_lines WHERE field_count IS DISTINCT FROM 4
UNION ALL
SELECT line_no, 'null_key', NULL, NULL FROM scan_zone_csv WHERE zone_id IS NULL
UNION ALL
SELECT line_no, 'duplicate_key', zone_id, count(zone_id) OVER (PARTITION BY zone_id) AS sharing
FROM scan_zone_csv QUALIFY sharing > 1
UNION ALL
SELECT line_no, 'borough_too_long', zone_id, length(borough) FROM scan_zone_csv WHERE length(borough) > 30
UNION ALL
SELECT line_no, 'zone_too_long', zone_id, length(zone) FROM scan_zone_csv WHERE length(zone) > 60
UNION ALL
SELECT line_no, 'service_zone_too_long', zone_id, length(service_zone)
FROM scan_zone_csv WHERE length(service_zone) > 30
