-- uses: edges, profiles
SELECT least(floor(a.age / 10) * 10, floor(b.age / 10) * 10)::BIGINT AS band_low,
       greatest(floor(a.age / 10) * 10, floor(b.age / 10) * 10)::BIGINT AS band_high, count(*) AS pairs
FROM fpairs p JOIN ages a ON a.user_id = p.user_a JOIN ages b ON b.user_id = p.user_b
WHERE a.age IS NOT NULL AND b.age IS NOT NULL
GROUP BY 1, 2
