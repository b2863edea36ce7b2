-- uses: edges, profiles, events, periods
, acted AS (
  SELECT valid_from::DATE AS day, started_by AS actor, 1 AS gained, 0 AS lost FROM periods WHERE valid_from IS NOT NULL
  UNION ALL SELECT valid_to::DATE, ended_by, 0, 1 FROM periods WHERE valid_to IS NOT NULL
)
SELECT day, regexp_replace(p.state, '^\s+|\s+$', '', 'g') AS state, sum(gained)::BIGINT AS gained, sum(lost)::BIGINT AS lost
FROM acted LEFT JOIN profiles p ON p.user_id = actor
GROUP BY 1, 2
