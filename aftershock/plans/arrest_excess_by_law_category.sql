-- Expected rows of arrest_excess_by_law_category, over the raw extracts registered as views.
WITH r AS (
  SELECT jurisdiction, LAW_CAT_CD AS law_category, CAST(date_trunc('month', CASE WHEN regexp_full_match(ARREST_DATE, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(ARREST_DATE, '%m/%d/%Y') AS DATE) END) AS DATE) AS month, ARREST_KEY FROM arrests
),
m AS (SELECT jurisdiction, law_category, month, count(DISTINCT ARREST_KEY) AS arrests FROM r
      WHERE law_category IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT *, CASE WHEN avg(arrests) OVER (PARTITION BY jurisdiction, law_category ORDER BY month ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) <> 0 THEN (CAST(100 AS DOUBLE) * (arrests - avg(arrests) OVER (PARTITION BY jurisdiction, law_category ORDER BY month ROWS BETWEEN 48 PRECEDING AND CURRENT ROW))) / avg(arrests) OVER (PARTITION BY jurisdiction, law_category ORDER BY month ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) END AS pscore FROM m)
SELECT jurisdiction, law_category, month, arrests, pscore FROM s WHERE month BETWEEN DATE '2019-09-01' AND DATE '2020-11-01'
