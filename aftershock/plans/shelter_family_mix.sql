-- Expected rows of shelter_family_mix, over the raw extracts registered as views.
WITH days AS (
  SELECT DISTINCT jurisdiction, CASE WHEN regexp_full_match(Date_of_Census, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(Date_of_Census, '%m/%d/%Y') AS DATE) END AS day, Families_with_Children_in_Shelter AS families,
         Single_Adult_Men_in_Shelter + Single_Adult_Women_in_Shelter + Families_with_Children_in_Shelter + Adult_Families_in_Shelter AS households
  FROM shelter_daily
)
SELECT jurisdiction, CAST(date_trunc('month', day) AS DATE) AS month, count(households) AS days,
       avg(families) FILTER (households IS NOT NULL) AS families, avg(households) AS households,
       avg(families) FILTER (households IS NOT NULL) / nullif(avg(households), 0) AS share
FROM days WHERE day IS NOT NULL GROUP BY 1, 2
