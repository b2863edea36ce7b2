-- uses: edges, profiles
SELECT regexp_replace(u.state, '^\s+|\s+$', '', 'g') AS user_state,
       regexp_replace(f.state, '^\s+|\s+$', '', 'g') AS friend_state, count(*) AS listings
FROM edges e JOIN profiles u ON u.user_id = e.user_id JOIN profiles f ON f.user_id = e.friend_id
GROUP BY 1, 2
