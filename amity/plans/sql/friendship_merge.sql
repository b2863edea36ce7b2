-- uses: edges, events, current
SELECT user_a, user_b, since FROM current
