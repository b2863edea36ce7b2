-- uses: edges, events, periods
SELECT user_a, user_b, valid_from, valid_to FROM periods
