-- Expected rows of gap_report, over the raw extracts registered as views.
WITH d AS (
  SELECT DISTINCT 'shelter_daily' AS source, jurisdiction, CASE WHEN regexp_full_match(Date_of_Census, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(Date_of_Census, '%m/%d/%Y') AS DATE) END AS date FROM shelter_daily
  UNION
  SELECT DISTINCT 'shelter_by_area' AS source, jurisdiction, CASE WHEN regexp_full_match(Report_Date, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(Report_Date, '%m/%d/%Y') AS DATE) END AS date FROM shelter_by_area
),
l AS (SELECT *, lag(date) OVER (PARTITION BY source, jurisdiction ORDER BY date) AS prev FROM d WHERE date IS NOT NULL)
SELECT source, jurisdiction, CAST(prev + 1 AS DATE) AS gap_start, CAST(date - 1 AS DATE) AS gap_end, CAST(date - prev - 1 AS INTEGER) AS days
FROM l WHERE date - prev > 1
