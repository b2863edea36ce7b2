-- uses: profiles
, tagged AS (
  SELECT reason FROM (SELECT DISTINCT file_name, line_no, reason FROM prof_reason) WHERE reason IS NOT NULL
  UNION ALL
  SELECT 'superseded' FROM prof_ranked WHERE rn > 1
  UNION ALL
  SELECT 'invalid_date' FROM prof_ranked WHERE rn = 1 AND dob IS NULL
)
SELECT reason, count(*) AS lines FROM tagged GROUP BY reason
