-- Expected rows of enrollment_excess, over the raw extracts registered as views.
WITH epi_versions AS (
  SELECT jurisdiction, CASE WHEN regexp_full_match(DATE_OF_INTEREST, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(DATE_OF_INTEREST, '%m/%d/%Y') AS DATE) END AS date, published_at,
    TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(CASE_COUNT AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS case_count,
    TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(HOSPITALIZED_COUNT AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS hosp_count,
    TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(DEATH_COUNT AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS death_count,
    TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(DEATH_COUNT_PROBABLE AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS death_count_prob,
    CAST(NK_CASE_COUNT AS BIGINT) AS nk_case_count,
    CAST(NK_HOSPITALIZED_COUNT AS BIGINT) AS nk_hospitalized_count,
    CAST(NK_DEATH_COUNT AS BIGINT) AS nk_death_count,
    CAST(EF_CASE_COUNT AS BIGINT) AS ef_case_count,
    CAST(EF_HOSPITALIZED_COUNT AS BIGINT) AS ef_hospitalized_count,
    CAST(EF_DEATH_COUNT AS BIGINT) AS ef_death_count,
    CAST(OH_CASE_COUNT AS BIGINT) AS oh_case_count,
    CAST(OH_HOSPITALIZED_COUNT AS BIGINT) AS oh_hospitalized_count,
    CAST(OH_DEATH_COUNT AS BIGINT) AS oh_death_count,
    CAST(WM_CASE_COUNT AS BIGINT) AS wm_case_count,
    CAST(WM_HOSPITALIZED_COUNT AS BIGINT) AS wm_hospitalized_count,
    CAST(WM_DEATH_COUNT AS BIGINT) AS wm_death_count,
    CAST(SL_CASE_COUNT AS BIGINT) AS sl_case_count,
    CAST(SL_HOSPITALIZED_COUNT AS BIGINT) AS sl_hospitalized_count,
    CAST(SL_DEATH_COUNT AS BIGINT) AS sl_death_count
  FROM epidemic_daily
),
epi_latest AS (
  SELECT * FROM epi_versions WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY jurisdiction, date ORDER BY published_at DESC) = 1
),
clean AS (
  SELECT jurisdiction, date,
    coalesce(case_count, 0) AS case_count, coalesce(hosp_count, 0) AS hosp_count,
    coalesce(death_count, 0) AS death_count, coalesce(death_count_prob, 0) AS death_count_prob,
    CAST(sum(coalesce(case_count, 0)) OVER w AS BIGINT) AS cum_case_count,
    CAST(sum(coalesce(hosp_count, 0)) OVER w AS BIGINT) AS cum_hosp_count,
    CAST(sum(coalesce(death_count, 0) + coalesce(death_count_prob, 0)) OVER w AS BIGINT) AS cum_death_count,
    CAST(sum(coalesce(death_count_prob, 0)) OVER w AS BIGINT) AS cum_death_count_prob,
    nk_case_count, nk_hospitalized_count, nk_death_count, ef_case_count, ef_hospitalized_count, ef_death_count, oh_case_count, oh_hospitalized_count, oh_death_count, wm_case_count, wm_hospitalized_count, wm_death_count, sl_case_count, sl_hospitalized_count, sl_death_count
  FROM epi_latest
  WINDOW w AS (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
monthly_epi AS (
  SELECT jurisdiction, CAST(date_trunc('month', date) AS DATE) AS date, CAST(sum(case_count) AS BIGINT) AS cases,
    CAST(sum(hosp_count) AS BIGINT) AS hosp
  FROM clean GROUP BY 1, 2
),
chip AS (
  SELECT County AS jurisdiction, CASE WHEN regexp_full_match(Enrollment_Date, '\d{4}/\d{1,2}/\d{1,2}') THEN CAST(try_strptime(Enrollment_Date, '%Y/%m/%d') AS DATE) END AS date, CAST(sum(TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(Number_of_Enrollees AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT)) AS BIGINT) AS chip_enrollees
  FROM child_plan_enrollment WHERE Economic_Region = 'Metro Core' AND CASE WHEN regexp_full_match(Enrollment_Date, '\d{4}/\d{1,2}/\d{1,2}') THEN CAST(try_strptime(Enrollment_Date, '%Y/%m/%d') AS DATE) END IS NOT NULL GROUP BY 1, 2
),
chip_s AS (SELECT *, CASE WHEN avg(chip_enrollees) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) <> 0 THEN (CAST(100 AS DOUBLE) * (chip_enrollees - avg(chip_enrollees) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW))) / avg(chip_enrollees) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) END AS chip_pscore FROM chip),
med AS (
  SELECT jurisdiction, CAST(date_trunc('month', CASE WHEN regexp_full_match(month, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(month, '%m/%d/%Y') AS DATE) END) AS DATE) AS date,
    CAST(sum(TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(Total_HRA_Enrolled_Medical_Assistance_Individuals AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT)) AS BIGINT) AS medicaid_enrollees
  FROM medicaid_enrollment WHERE CASE WHEN regexp_full_match(month, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(month, '%m/%d/%Y') AS DATE) END IS NOT NULL GROUP BY 1, 2
),
med_s AS (SELECT *, CASE WHEN avg(medicaid_enrollees) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) <> 0 THEN (CAST(100 AS DOUBLE) * (medicaid_enrollees - avg(medicaid_enrollees) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW))) / avg(medicaid_enrollees) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) END AS medicaid_pscore FROM med)
SELECT c.jurisdiction, c.date, c.chip_enrollees, c.chip_pscore, m.medicaid_enrollees, m.medicaid_pscore, e.cases
FROM chip_s c LEFT JOIN med_s m ON m.jurisdiction = c.jurisdiction AND m.date = c.date
LEFT JOIN monthly_epi e ON e.jurisdiction = c.jurisdiction AND e.date = c.date
WHERE c.date BETWEEN DATE '2019-09-01' AND DATE '2020-10-01'
