-- Expected rows of same_month_pscore, over the raw extracts registered as views.
WITH arrest_months AS (
  SELECT jurisdiction, CAST(date_trunc('month', CASE WHEN regexp_full_match(ARREST_DATE, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(ARREST_DATE, '%m/%d/%Y') AS DATE) END) AS DATE) AS month, count(DISTINCT ARREST_KEY) AS arrests
  FROM arrests WHERE CASE WHEN regexp_full_match(ARREST_DATE, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(ARREST_DATE, '%m/%d/%Y') AS DATE) END IS NOT NULL GROUP BY 1, 2
),
base AS (SELECT jurisdiction, month(month) AS m, avg(arrests) AS baseline FROM arrest_months
         WHERE month BETWEEN DATE '2010-01-01' AND DATE '2019-12-31' GROUP BY 1, 2)
SELECT s.jurisdiction, s.month, a.arrests AS value, b.baseline, CASE WHEN b.baseline <> 0 THEN (a.arrests - b.baseline) / b.baseline END AS pscore
FROM (SELECT k.*, CAST(g.g AS DATE) AS month FROM (SELECT DISTINCT jurisdiction FROM arrests) k CROSS JOIN generate_series(DATE '2020-01-01', DATE '2020-11-01', INTERVAL 1 MONTH) g(g)) s
LEFT JOIN arrest_months a ON a.jurisdiction = s.jurisdiction AND a.month = s.month
LEFT JOIN base b ON b.jurisdiction = s.jurisdiction AND b.m = month(s.month)
