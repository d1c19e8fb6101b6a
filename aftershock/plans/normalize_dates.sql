-- Expected rows of normalize_dates, over the raw extracts registered as views.
SELECT ARREST_DATE AS raw, CASE WHEN regexp_full_match(ARREST_DATE, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(ARREST_DATE, '%m/%d/%Y') AS DATE) END AS date, count(*) AS rows FROM arrests GROUP BY 1, 2
