-- Expected rows of anxiety_series, over the raw extracts registered as views.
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
census AS (
  SELECT DISTINCT jurisdiction, CASE WHEN regexp_full_match(Date_of_Census, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(Date_of_Census, '%m/%d/%Y') AS DATE) END AS date,
    TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(Total_Adults_in_Shelter AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS adults,
    TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(Total_Children_in_Shelter AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS children,
    TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(Total_Individuals_in_Shelter AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS total
  FROM shelter_daily WHERE CASE WHEN regexp_full_match(Date_of_Census, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(Date_of_Census, '%m/%d/%Y') AS DATE) END IS NOT NULL
),
chip AS (
  SELECT County AS jurisdiction, CASE WHEN regexp_full_match(Enrollment_Date, '\d{4}/\d{1,2}/\d{1,2}') THEN CAST(try_strptime(Enrollment_Date, '%Y/%m/%d') AS DATE) END AS date, CAST(sum(TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(Number_of_Enrollees AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT)) AS BIGINT) AS chip_enrollees
  FROM child_plan_enrollment WHERE Economic_Region = 'Metro Core' AND CASE WHEN regexp_full_match(Enrollment_Date, '\d{4}/\d{1,2}/\d{1,2}') THEN CAST(try_strptime(Enrollment_Date, '%Y/%m/%d') AS DATE) END IS NOT NULL GROUP BY 1, 2
),
chip_s AS (SELECT *, CASE WHEN avg(chip_enrollees) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) <> 0 THEN (chip_enrollees - avg(chip_enrollees) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW)) / avg(chip_enrollees) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) END AS chip_pscore FROM chip),
med AS (
  SELECT jurisdiction, CAST(date_trunc('month', CASE WHEN regexp_full_match(month, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(month, '%m/%d/%Y') AS DATE) END) AS DATE) AS date,
    CAST(sum(TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(Total_HRA_Enrolled_Medical_Assistance_Individuals AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT)) AS BIGINT) AS medicaid_enrollees
  FROM medicaid_enrollment WHERE CASE WHEN regexp_full_match(month, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(month, '%m/%d/%Y') AS DATE) END IS NOT NULL GROUP BY 1, 2
),
med_s AS (SELECT *, CASE WHEN avg(medicaid_enrollees) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) <> 0 THEN (medicaid_enrollees - avg(medicaid_enrollees) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW)) / avg(medicaid_enrollees) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) END AS medicaid_pscore FROM med),
shoot_m AS (
  SELECT jurisdiction, CAST(date_trunc('month', CASE WHEN regexp_full_match(OCCUR_DATE, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(OCCUR_DATE, '%m/%d/%Y') AS DATE) END) AS DATE) AS date, count(DISTINCT INCIDENT_KEY) AS shooting_count
  FROM shootings WHERE CASE WHEN regexp_full_match(OCCUR_DATE, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(OCCUR_DATE, '%m/%d/%Y') AS DATE) END IS NOT NULL GROUP BY 1, 2
),
arrest_m AS (
  SELECT jurisdiction, CAST(date_trunc('month', CASE WHEN regexp_full_match(ARREST_DATE, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(ARREST_DATE, '%m/%d/%Y') AS DATE) END) AS DATE) AS date, count(DISTINCT ARREST_KEY) AS arrest_count
  FROM arrests WHERE CASE WHEN regexp_full_match(ARREST_DATE, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(ARREST_DATE, '%m/%d/%Y') AS DATE) END > DATE '2019-06-01' GROUP BY 1, 2
),
safety AS (
  SELECT s.jurisdiction, s.date, s.shooting_count, a.arrest_count, e.cases,
    CASE WHEN avg(s.shooting_count) OVER (PARTITION BY s.jurisdiction ORDER BY s.date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) <> 0 THEN (s.shooting_count - avg(s.shooting_count) OVER (PARTITION BY s.jurisdiction ORDER BY s.date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW)) / avg(s.shooting_count) OVER (PARTITION BY s.jurisdiction ORDER BY s.date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) END AS shooting_pscore,
    CASE WHEN avg(a.arrest_count) OVER (PARTITION BY s.jurisdiction ORDER BY s.date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) <> 0 THEN (a.arrest_count - avg(a.arrest_count) OVER (PARTITION BY s.jurisdiction ORDER BY s.date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW)) / avg(a.arrest_count) OVER (PARTITION BY s.jurisdiction ORDER BY s.date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) END AS arrest_pscore
  FROM shoot_m s LEFT JOIN arrest_m a ON a.jurisdiction = s.jurisdiction AND a.date = s.date
  LEFT JOIN monthly_epi e ON e.jurisdiction = s.jurisdiction AND e.date = s.date
),
bed_months AS (
  SELECT jurisdiction, month, CAST(avg(nursing) AS DOUBLE) AS nursing_mean, CAST(avg(pediatric) AS DOUBLE) AS pediatric_mean, CAST(avg(ventilator) AS DOUBLE) AS ventilator_mean, CAST(avg(tbi) AS DOUBLE) AS tbi_mean, CAST(avg(adult_day) AS DOUBLE) AS adult_day_mean
  FROM (SELECT jurisdiction, CAST(date_trunc('month', CASE WHEN regexp_full_match(CENSUS_DATE, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(CENSUS_DATE, '%m/%d/%Y') AS DATE) END) AS DATE) AS month, TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(Nursing_Home_Beds_Available AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS nursing, TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(Pediatric_Beds_Available AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS pediatric, TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(Ventilator_Beds_Available AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS ventilator, TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(Traumatic_Brain_Injury_Beds_Available AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS tbi, TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(Adult_Day_Health_Care_Slots_Available AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS adult_day FROM bed_census) b
  WHERE month IS NOT NULL GROUP BY 1, 2
),
bed_base AS (
  SELECT b.jurisdiction, b.month AS date, b.*, CAST(CASE WHEN coalesce(e.hosp, 1) <> 0 THEN b.nursing_mean / coalesce(e.hosp, 1) END AS DOUBLE) AS nursing_per_hosp, CAST(CASE WHEN coalesce(e.hosp, 1) <> 0 THEN b.pediatric_mean / coalesce(e.hosp, 1) END AS DOUBLE) AS pediatric_per_hosp, CAST(CASE WHEN coalesce(e.hosp, 1) <> 0 THEN b.ventilator_mean / coalesce(e.hosp, 1) END AS DOUBLE) AS ventilator_per_hosp, CAST(CASE WHEN coalesce(e.hosp, 1) <> 0 THEN b.tbi_mean / coalesce(e.hosp, 1) END AS DOUBLE) AS tbi_per_hosp, CAST(CASE WHEN coalesce(e.hosp, 1) <> 0 THEN b.adult_day_mean / coalesce(e.hosp, 1) END AS DOUBLE) AS adult_day_per_hosp
  FROM bed_months b LEFT JOIN monthly_epi e ON e.jurisdiction = b.jurisdiction AND e.date = b.month
),
bed_scores AS (
  SELECT *,
    CASE WHEN avg(nursing_mean) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) <> 0 THEN (nursing_mean - avg(nursing_mean) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW)) / avg(nursing_mean) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) END AS nursing_pscore,
    CASE WHEN avg(adult_day_mean) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) <> 0 THEN (adult_day_mean - avg(adult_day_mean) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW)) / avg(adult_day_mean) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) END AS adult_day_pscore,
    CASE WHEN avg(nursing_per_hosp) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) <> 0 THEN (nursing_per_hosp - avg(nursing_per_hosp) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW)) / avg(nursing_per_hosp) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) END AS nursing_hosp_pscore,
    CASE WHEN avg(adult_day_per_hosp) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) <> 0 THEN (adult_day_per_hosp - avg(adult_day_per_hosp) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW)) / avg(adult_day_per_hosp) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) END AS adult_day_hosp_pscore,
    CASE WHEN avg(pediatric_per_hosp) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) <> 0 THEN (pediatric_per_hosp - avg(pediatric_per_hosp) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW)) / avg(pediatric_per_hosp) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) END AS pediatric_hosp_pscore,
    CASE WHEN avg(tbi_per_hosp) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) <> 0 THEN (tbi_per_hosp - avg(tbi_per_hosp) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW)) / avg(tbi_per_hosp) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) END AS tbi_hosp_pscore,
    CASE WHEN avg(ventilator_per_hosp) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) <> 0 THEN (ventilator_per_hosp - avg(ventilator_per_hosp) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW)) / avg(ventilator_per_hosp) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) END AS ventilator_hosp_pscore
  FROM bed_base
),
hardship AS (
  SELECT m.jurisdiction, m.date, h.homeless, e.employed
  FROM (SELECT k.*, CAST(g.g AS DATE) AS date FROM (SELECT jurisdiction FROM shelter_daily UNION SELECT jurisdiction FROM employment_monthly) k CROSS JOIN generate_series(DATE '2019-01-01', DATE '2020-11-01', INTERVAL 1 MONTH) g(g)) m
  LEFT JOIN (SELECT jurisdiction, CAST(date_trunc('month', date) AS DATE) AS date, avg(adults + children) AS homeless FROM census GROUP BY 1, 2) h
    ON h.jurisdiction = m.jurisdiction AND h.date = m.date
  LEFT JOIN (SELECT jurisdiction, CASE WHEN REFERENCE_MONTH BETWEEN 1 AND 12 AND REFERENCE_YEAR BETWEEN 1 AND 9999 THEN make_date(CAST(REFERENCE_YEAR AS BIGINT), CAST(REFERENCE_MONTH AS BIGINT), 1) END AS date, avg(EMPLOYMENT) AS employed
             FROM employment_monthly WHERE INDUSTRY = 'Total Nonfarm' AND CASE WHEN REFERENCE_MONTH BETWEEN 1 AND 12 AND REFERENCE_YEAR BETWEEN 1 AND 9999 THEN make_date(CAST(REFERENCE_YEAR AS BIGINT), CAST(REFERENCE_MONTH AS BIGINT), 1) END IS NOT NULL GROUP BY 1, 2) e
    ON e.jurisdiction = m.jurisdiction AND e.date = m.date
),
anxiety AS (
  SELECT jurisdiction, CASE WHEN regexp_full_match(DATE, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(DATE, '%m/%d/%Y') AS DATE) END AS date, avg(TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS anxiety_score
  FROM anxiety_survey WHERE CASE WHEN regexp_full_match(DATE, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(DATE, '%m/%d/%Y') AS DATE) END IS NOT NULL GROUP BY 1, 2
),
panel AS (
  SELECT c.jurisdiction, c.date, c.chip_enrollees, m.medicaid_enrollees, h.homeless, h.employed, a.anxiety_score,
    s.shooting_count, s.arrest_count, s.shooting_pscore, s.arrest_pscore, e.cases,
    b.nursing_pscore, b.adult_day_pscore, b.nursing_hosp_pscore, b.adult_day_hosp_pscore, b.pediatric_hosp_pscore,
    b.tbi_hosp_pscore, b.ventilator_hosp_pscore, b.pediatric_per_hosp, b.tbi_per_hosp, b.nursing_per_hosp,
    b.ventilator_per_hosp
  FROM chip c
  LEFT JOIN med m ON m.jurisdiction = c.jurisdiction AND m.date = c.date
  LEFT JOIN hardship h ON h.jurisdiction = c.jurisdiction AND h.date = c.date
  LEFT JOIN anxiety a ON a.jurisdiction = c.jurisdiction AND a.date = c.date
  LEFT JOIN safety s ON s.jurisdiction = c.jurisdiction AND s.date = c.date
  LEFT JOIN monthly_epi e ON e.jurisdiction = c.jurisdiction AND e.date = c.date
  LEFT JOIN bed_scores b ON b.jurisdiction = c.jurisdiction AND b.date = c.date
  WHERE c.date BETWEEN DATE '2019-01-01' AND DATE '2020-11-30'
)
SELECT jurisdiction, date, anxiety_score FROM anxiety
