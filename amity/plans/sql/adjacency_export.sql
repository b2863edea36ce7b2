-- uses: edges, events, current
SELECT user_id, CAST(user_id AS VARCHAR) || chr(9) || array_to_string(list_sort(list(friend_id)), ',') AS line
FROM cur_edges GROUP BY user_id
