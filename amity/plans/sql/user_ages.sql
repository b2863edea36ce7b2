-- uses: profiles
SELECT user_id, age, age_month_ignored FROM ages
