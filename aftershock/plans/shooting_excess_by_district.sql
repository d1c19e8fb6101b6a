-- Expected rows of shooting_excess_by_district, over the raw extracts registered as views.
WITH r AS (
  SELECT jurisdiction, upper(regexp_replace(BORO, '^\s+|\s+$', '', 'g')) AS district, CAST(date_trunc('month', CASE WHEN regexp_full_match(OCCUR_DATE, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(OCCUR_DATE, '%m/%d/%Y') AS DATE) END) AS DATE) AS month, INCIDENT_KEY FROM shootings
),
m AS (SELECT jurisdiction, district, month, count(DISTINCT INCIDENT_KEY) AS incidents FROM r
      WHERE district IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT *, CASE WHEN avg(incidents) OVER (PARTITION BY jurisdiction, district ORDER BY month ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) <> 0 THEN (CAST(100 AS DOUBLE) * (incidents - avg(incidents) OVER (PARTITION BY jurisdiction, district ORDER BY month ROWS BETWEEN 48 PRECEDING AND CURRENT ROW))) / avg(incidents) OVER (PARTITION BY jurisdiction, district ORDER BY month ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) END AS pscore FROM m)
SELECT jurisdiction, district, month, incidents, pscore FROM s WHERE month BETWEEN DATE '2019-09-01' AND DATE '2020-11-01'
