SELECT * FROM zone_report
WHERE zone = (SELECT zone FROM zones WHERE zone IS NOT NULL GROUP BY zone ORDER BY count(*) DESC, zone LIMIT 1)
