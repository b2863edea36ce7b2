-- uses: edges, events, current
SELECT user_a, user_b, count(*) AS mutual_count FROM cur_common GROUP BY 1, 2
