-- Expected rows of bed_availability_excess, over the raw extracts registered as views.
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
    CASE WHEN avg(nursing_mean) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) <> 0 THEN (CAST(100 AS DOUBLE) * (nursing_mean - avg(nursing_mean) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW))) / avg(nursing_mean) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) END AS nursing_pscore,
    CASE WHEN avg(adult_day_mean) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) <> 0 THEN (CAST(100 AS DOUBLE) * (adult_day_mean - avg(adult_day_mean) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW))) / avg(adult_day_mean) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) END AS adult_day_pscore,
    CASE WHEN avg(nursing_per_hosp) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) <> 0 THEN (CAST(100 AS DOUBLE) * (nursing_per_hosp - avg(nursing_per_hosp) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW))) / avg(nursing_per_hosp) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) END AS nursing_hosp_pscore,
    CASE WHEN avg(adult_day_per_hosp) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) <> 0 THEN (CAST(100 AS DOUBLE) * (adult_day_per_hosp - avg(adult_day_per_hosp) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW))) / avg(adult_day_per_hosp) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) END AS adult_day_hosp_pscore,
    CASE WHEN avg(pediatric_per_hosp) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) <> 0 THEN (CAST(100 AS DOUBLE) * (pediatric_per_hosp - avg(pediatric_per_hosp) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW))) / avg(pediatric_per_hosp) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) END AS pediatric_hosp_pscore,
    CASE WHEN avg(tbi_per_hosp) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) <> 0 THEN (CAST(100 AS DOUBLE) * (tbi_per_hosp - avg(tbi_per_hosp) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW))) / avg(tbi_per_hosp) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) END AS tbi_hosp_pscore,
    CASE WHEN avg(ventilator_per_hosp) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) <> 0 THEN (CAST(100 AS DOUBLE) * (ventilator_per_hosp - avg(ventilator_per_hosp) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW))) / avg(ventilator_per_hosp) OVER (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 48 PRECEDING AND CURRENT ROW) END AS ventilator_hosp_pscore
  FROM bed_base
)
SELECT b.jurisdiction, b.date, nursing_pscore, adult_day_pscore, nursing_hosp_pscore, adult_day_hosp_pscore,
  pediatric_hosp_pscore, tbi_hosp_pscore, ventilator_hosp_pscore, pediatric_per_hosp, tbi_per_hosp, nursing_per_hosp, e.cases
FROM bed_scores b LEFT JOIN monthly_epi e ON e.jurisdiction = b.jurisdiction AND e.date = b.date
WHERE b.date BETWEEN DATE '2019-09-01' AND DATE '2020-11-01'
