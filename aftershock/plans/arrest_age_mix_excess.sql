-- Expected rows of arrest_age_mix_excess, over the raw extracts registered as views.
WITH counts AS (
  SELECT jurisdiction, coalesce(regexp_extract(AGE_GROUP, '^\s*(<18|18-24|25-44|45-64|65\+)\s*$', 1), '') AS age,
         CAST(date_trunc('month', CASE WHEN regexp_full_match(ARREST_DATE, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(ARREST_DATE, '%m/%d/%Y') AS DATE) END) AS DATE) AS month, ARREST_KEY
  FROM arrests
),
monthly AS (
  SELECT jurisdiction, CASE WHEN age = '' THEN 'UNKNOWN' ELSE age END AS age_group, month, count(DISTINCT ARREST_KEY) AS arrests
  FROM counts WHERE month IS NOT NULL GROUP BY 1, 2, 3
),
scored AS (
  SELECT *, arrests / sum(arrests) OVER (PARTITION BY jurisdiction, month) AS share,
         avg(arrests) OVER (PARTITION BY jurisdiction, age_group ORDER BY month ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) AS m
  FROM monthly
)
SELECT jurisdiction, age_group, month, arrests, share, 100 * (arrests - m) / m AS pscore
FROM scored WHERE month BETWEEN DATE '2019-09-01' AND DATE '2020-11-01'
