-- Expected rows of pivot_mean, over the raw extracts registered as views.
WITH r AS (
  SELECT jurisdiction, CASE WHEN REFERENCE_MONTH BETWEEN 1 AND 12 AND REFERENCE_YEAR BETWEEN 1 AND 9999 THEN make_date(CAST(REFERENCE_YEAR AS BIGINT), CAST(REFERENCE_MONTH AS BIGINT), 1) END AS month, INDUSTRY,
    coalesce(CAST(EMPLOYMENT AS DOUBLE), 0) AS e
  FROM employment_monthly
)
SELECT jurisdiction, month,
  avg(e) FILTER (WHERE INDUSTRY = 'Total Nonfarm') AS Total_Nonfarm,
  avg(e) FILTER (WHERE INDUSTRY = 'Total Private') AS Total_Private,
  avg(e) FILTER (WHERE INDUSTRY = 'Leisure and Hospitality') AS Leisure_and_Hospitality,
  avg(e) FILTER (WHERE INDUSTRY = 'Retail Trade') AS Retail_Trade,
  avg(e) FILTER (WHERE INDUSTRY = 'Information') AS Information
FROM r WHERE month IS NOT NULL GROUP BY 1, 2
