-- Expected rows of employment_excess, over the raw extracts registered as views.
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
emp_values AS (
  SELECT jurisdiction, replace(replace(INDUSTRY, ' ', '_'), ',', '') AS industry,
    CASE WHEN REFERENCE_MONTH BETWEEN 1 AND 12 AND REFERENCE_YEAR BETWEEN 1 AND 9999 THEN make_date(CAST(REFERENCE_YEAR AS BIGINT), CAST(REFERENCE_MONTH AS BIGINT), 1) END AS month, avg(coalesce(CAST(EMPLOYMENT AS DOUBLE), 0)) AS value
  FROM employment_monthly WHERE CASE WHEN REFERENCE_MONTH BETWEEN 1 AND 12 AND REFERENCE_YEAR BETWEEN 1 AND 9999 THEN make_date(CAST(REFERENCE_YEAR AS BIGINT), CAST(REFERENCE_MONTH AS BIGINT), 1) END IS NOT NULL GROUP BY 1, 2, 3
),
emp_excess AS (
  SELECT k.jurisdiction, i.industry, CAST(g.g AS DATE) AS date, c.cum_case_count, c.cum_hosp_count, c.cum_death_count,
    b.baseline, v.value, CASE WHEN b.baseline <> 0 THEN (v.value - b.baseline) / b.baseline END AS pscore
  FROM (SELECT DISTINCT jurisdiction FROM employment_monthly) k
  CROSS JOIN (VALUES ('Total_Nonfarm'), ('Total_Private'), ('Educational_and_Health_Services'), ('Professional_and_Business_Services'), ('Trade_Transportation_and_Utilities'), ('Public_Administration'), ('Financial_Activities'), ('Leisure_and_Hospitality'), ('Retail_Trade'), ('Wholesale_Trade'), ('Manufacturing'), ('Information')) i(industry)
  CROSS JOIN generate_series(DATE '2020-02-01', DATE '2020-10-01', INTERVAL 1 MONTH) g(g)
  LEFT JOIN emp_values v ON v.jurisdiction = k.jurisdiction AND v.industry = i.industry AND v.month = CAST(g.g AS DATE)
  LEFT JOIN (SELECT jurisdiction, industry, month(month) AS m, avg(value) AS baseline FROM emp_values
             WHERE month BETWEEN DATE '2010-01-01' AND DATE '2019-12-31' GROUP BY 1, 2, 3) b
    ON b.jurisdiction = k.jurisdiction AND b.industry = i.industry AND b.m = month(CAST(g.g AS DATE))
  LEFT JOIN clean c ON c.jurisdiction = k.jurisdiction AND c.date = last_day(CAST(g.g AS DATE))
)
SELECT * FROM emp_excess
