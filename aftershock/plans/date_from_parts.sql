-- Expected rows of date_from_parts, over the raw extracts registered as views.
SELECT CAST(REFERENCE_YEAR AS INTEGER) AS REFERENCE_YEAR, CAST(REFERENCE_MONTH AS INTEGER) AS REFERENCE_MONTH,
  CASE WHEN REFERENCE_MONTH BETWEEN 1 AND 12 AND REFERENCE_YEAR BETWEEN 1 AND 9999 THEN make_date(CAST(REFERENCE_YEAR AS BIGINT), CAST(REFERENCE_MONTH AS BIGINT), 1) END AS month_start, count(*) AS rows
FROM employment_monthly GROUP BY 1, 2, 3
