SELECT coalesce((SELECT peso_rate FROM rate_answers ORDER BY fetch_id DESC LIMIT 1), 17.5) AS usd_mxn_rate
