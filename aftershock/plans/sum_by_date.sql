-- Expected rows of sum_by_date, over the raw extracts registered as views.
WITH chip AS (
  SELECT County AS jurisdiction, CASE WHEN regexp_full_match(Enrollment_Date, '\d{4}/\d{1,2}/\d{1,2}') THEN CAST(try_strptime(Enrollment_Date, '%Y/%m/%d') AS DATE) END AS date, CAST(sum(TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(Number_of_Enrollees AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT)) AS BIGINT) AS chip_enrollees
  FROM child_plan_enrollment WHERE Economic_Region = 'Metro Core' AND CASE WHEN regexp_full_match(Enrollment_Date, '\d{4}/\d{1,2}/\d{1,2}') THEN CAST(try_strptime(Enrollment_Date, '%Y/%m/%d') AS DATE) END IS NOT NULL GROUP BY 1, 2
),
chip_s AS (SELECT *, CASE WHEN avg(chip_enrollees) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) <> 0 THEN (chip_enrollees - avg(chip_enrollees) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW)) / avg(chip_enrollees) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) END AS chip_pscore FROM chip),
med AS (
  SELECT jurisdiction, CAST(date_trunc('month', CASE WHEN regexp_full_match(month, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(month, '%m/%d/%Y') AS DATE) END) AS DATE) AS date,
    CAST(sum(TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(Total_HRA_Enrolled_Medical_Assistance_Individuals AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT)) AS BIGINT) AS medicaid_enrollees
  FROM medicaid_enrollment WHERE CASE WHEN regexp_full_match(month, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(month, '%m/%d/%Y') AS DATE) END IS NOT NULL GROUP BY 1, 2
),
med_s AS (SELECT *, CASE WHEN avg(medicaid_enrollees) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) <> 0 THEN (medicaid_enrollees - avg(medicaid_enrollees) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW)) / avg(medicaid_enrollees) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) END AS medicaid_pscore FROM med)
SELECT jurisdiction AS County, date, chip_enrollees AS enrollees FROM chip
