SELECT bins.*, coalesce(sum(occurrences), 0)::BIGINT AS trips
FROM (
    SELECT column_name, bin::INT AS bin, bin * ((high - low) / 80) + low AS bin_low,
        if(bin = 79, high, (bin + 1) * ((high - low) / 80) + low) AS bin_high
    FROM (
        SELECT column_name, if(min(value) = max(value), 0.5, 0) AS margin,
            min(value) - margin AS low, max(value) + margin AS high, unnest(range(80)) AS bin
        FROM clamped_values
        GROUP BY column_name
    )
) AS bins
LEFT JOIN clamped_values AS seen
    ON seen.column_name = bins.column_name AND value >= bin_low AND value < if(bin = 79, bin_high + 1, bin_high)
GROUP BY ALL
