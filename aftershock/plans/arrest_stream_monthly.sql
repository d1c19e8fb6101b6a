-- Expected rows of arrest_stream_monthly, over the raw extracts registered as views.
WITH arrest_months AS (
  SELECT jurisdiction, CAST(date_trunc('month', CASE WHEN regexp_full_match(ARREST_DATE, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(ARREST_DATE, '%m/%d/%Y') AS DATE) END) AS DATE) AS month, count(DISTINCT ARREST_KEY) AS arrests
  FROM arrests WHERE CASE WHEN regexp_full_match(ARREST_DATE, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(ARREST_DATE, '%m/%d/%Y') AS DATE) END IS NOT NULL GROUP BY 1, 2
)
SELECT jurisdiction, month, arrests FROM arrest_months
