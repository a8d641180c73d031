SELECT variant, least(1 << (length(bin(events_in_window)) - 1), 64)::INTEGER AS band_start,
       count(*) AS users, sum(purchased)::BIGINT AS conversions,
       avg(purchased) AS conversion_rate, avg(revenue) AS revenue_per_user
FROM {{build_user_outcomes}}
WHERE variant IS NOT NULL
GROUP BY ALL
