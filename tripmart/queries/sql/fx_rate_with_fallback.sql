SELECT fetch_id, if(peso_rate IS NULL, NULL, rate_date) AS rate_date,
    coalesce(peso_rate, 17.5) AS usd_mxn_rate, peso_rate IS NULL AS used_fallback
FROM rate_answers
