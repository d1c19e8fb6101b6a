-- Expected rows of enrollment_excess_by_region, over the raw extracts registered as views.
WITH t AS (
  SELECT Economic_Region AS region, CASE WHEN regexp_full_match(Enrollment_Date, '\d{4}/\d{1,2}/\d{1,2}') THEN CAST(try_strptime(Enrollment_Date, '%Y/%m/%d') AS DATE) END AS date, CAST(sum(TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(Number_of_Enrollees AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT)) AS BIGINT) AS enrollees
  FROM child_plan_enrollment WHERE CASE WHEN regexp_full_match(Enrollment_Date, '\d{4}/\d{1,2}/\d{1,2}') THEN CAST(try_strptime(Enrollment_Date, '%Y/%m/%d') AS DATE) END IS NOT NULL GROUP BY 1, 2
),
s AS (SELECT *, CASE WHEN avg(enrollees) OVER (PARTITION BY region ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) <> 0 THEN (CAST(100 AS DOUBLE) * (enrollees - avg(enrollees) OVER (PARTITION BY region ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW))) / avg(enrollees) OVER (PARTITION BY region ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) END AS pscore FROM t)
SELECT region, date, enrollees, pscore FROM s WHERE date BETWEEN DATE '2019-09-01' AND DATE '2020-10-01'
