-- Expected rows of sector_employment_study, over the raw extracts registered as views.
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
),
wide AS (SELECT jurisdiction, date, max(value) FILTER (WHERE industry = 'Total_Nonfarm') AS Total_Nonfarm, max(value) FILTER (WHERE industry = 'Total_Private') AS Total_Private, max(value) FILTER (WHERE industry = 'Educational_and_Health_Services') AS Educational_and_Health_Services, max(value) FILTER (WHERE industry = 'Professional_and_Business_Services') AS Professional_and_Business_Services, max(value) FILTER (WHERE industry = 'Financial_Activities') AS Financial_Activities, max(value) FILTER (WHERE industry = 'Leisure_and_Hospitality') AS Leisure_and_Hospitality, max(value) FILTER (WHERE industry = 'Retail_Trade') AS Retail_Trade FROM emp_excess GROUP BY 1, 2),
epi AS (
  SELECT jurisdiction, CAST(date_trunc('month', date) AS DATE) AS date, sum(case_count) AS cases, sum(hosp_count) AS hospitalizations,
    sum(death_count + death_count_prob) AS deaths
  FROM clean GROUP BY 1, 2
),
rows AS (
  SELECT w.*, e.cases, e.hospitalizations, e.deaths FROM wide w
  LEFT JOIN epi e ON e.jurisdiction = w.jurisdiction AND e.date = w.date
)
SELECT jurisdiction, 'cases' AS x, 'cases' AS y, regr_count(CAST(cases AS DOUBLE), CAST(cases AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(cases AS DOUBLE), CAST(cases AS DOUBLE)) >= 2 AND regr_sxx(CAST(cases AS DOUBLE), CAST(cases AS DOUBLE)) > 0 AND regr_syy(CAST(cases AS DOUBLE), CAST(cases AS DOUBLE)) > 0 THEN CAST(round_even(1.0, 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'cases' AS x, 'hospitalizations' AS y, regr_count(CAST(cases AS DOUBLE), CAST(hospitalizations AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(cases AS DOUBLE), CAST(hospitalizations AS DOUBLE)) >= 2 AND regr_sxx(CAST(cases AS DOUBLE), CAST(hospitalizations AS DOUBLE)) > 0 AND regr_syy(CAST(cases AS DOUBLE), CAST(hospitalizations AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(cases AS DOUBLE), CAST(hospitalizations AS DOUBLE)) / sqrt(regr_sxx(CAST(cases AS DOUBLE), CAST(hospitalizations AS DOUBLE)) * regr_syy(CAST(cases AS DOUBLE), CAST(hospitalizations AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'cases' AS x, 'deaths' AS y, regr_count(CAST(cases AS DOUBLE), CAST(deaths AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(cases AS DOUBLE), CAST(deaths AS DOUBLE)) >= 2 AND regr_sxx(CAST(cases AS DOUBLE), CAST(deaths AS DOUBLE)) > 0 AND regr_syy(CAST(cases AS DOUBLE), CAST(deaths AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(cases AS DOUBLE), CAST(deaths AS DOUBLE)) / sqrt(regr_sxx(CAST(cases AS DOUBLE), CAST(deaths AS DOUBLE)) * regr_syy(CAST(cases AS DOUBLE), CAST(deaths AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'cases' AS x, 'Total_Nonfarm' AS y, regr_count(CAST(cases AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(cases AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) >= 2 AND regr_sxx(CAST(cases AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) > 0 AND regr_syy(CAST(cases AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(cases AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) / sqrt(regr_sxx(CAST(cases AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) * regr_syy(CAST(cases AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'cases' AS x, 'Total_Private' AS y, regr_count(CAST(cases AS DOUBLE), CAST(Total_Private AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(cases AS DOUBLE), CAST(Total_Private AS DOUBLE)) >= 2 AND regr_sxx(CAST(cases AS DOUBLE), CAST(Total_Private AS DOUBLE)) > 0 AND regr_syy(CAST(cases AS DOUBLE), CAST(Total_Private AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(cases AS DOUBLE), CAST(Total_Private AS DOUBLE)) / sqrt(regr_sxx(CAST(cases AS DOUBLE), CAST(Total_Private AS DOUBLE)) * regr_syy(CAST(cases AS DOUBLE), CAST(Total_Private AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'cases' AS x, 'Educational_and_Health_Services' AS y, regr_count(CAST(cases AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(cases AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) >= 2 AND regr_sxx(CAST(cases AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) > 0 AND regr_syy(CAST(cases AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(cases AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) / sqrt(regr_sxx(CAST(cases AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) * regr_syy(CAST(cases AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'cases' AS x, 'Professional_and_Business_Services' AS y, regr_count(CAST(cases AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(cases AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) >= 2 AND regr_sxx(CAST(cases AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) > 0 AND regr_syy(CAST(cases AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(cases AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) / sqrt(regr_sxx(CAST(cases AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) * regr_syy(CAST(cases AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'cases' AS x, 'Financial_Activities' AS y, regr_count(CAST(cases AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(cases AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) >= 2 AND regr_sxx(CAST(cases AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) > 0 AND regr_syy(CAST(cases AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(cases AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) / sqrt(regr_sxx(CAST(cases AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) * regr_syy(CAST(cases AS DOUBLE), CAST(Financial_Activities AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'cases' AS x, 'Leisure_and_Hospitality' AS y, regr_count(CAST(cases AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(cases AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) >= 2 AND regr_sxx(CAST(cases AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) > 0 AND regr_syy(CAST(cases AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(cases AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) / sqrt(regr_sxx(CAST(cases AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) * regr_syy(CAST(cases AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'cases' AS x, 'Retail_Trade' AS y, regr_count(CAST(cases AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(cases AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) >= 2 AND regr_sxx(CAST(cases AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) > 0 AND regr_syy(CAST(cases AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(cases AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) / sqrt(regr_sxx(CAST(cases AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) * regr_syy(CAST(cases AS DOUBLE), CAST(Retail_Trade AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'hospitalizations' AS x, 'cases' AS y, regr_count(CAST(hospitalizations AS DOUBLE), CAST(cases AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(hospitalizations AS DOUBLE), CAST(cases AS DOUBLE)) >= 2 AND regr_sxx(CAST(hospitalizations AS DOUBLE), CAST(cases AS DOUBLE)) > 0 AND regr_syy(CAST(hospitalizations AS DOUBLE), CAST(cases AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(hospitalizations AS DOUBLE), CAST(cases AS DOUBLE)) / sqrt(regr_sxx(CAST(hospitalizations AS DOUBLE), CAST(cases AS DOUBLE)) * regr_syy(CAST(hospitalizations AS DOUBLE), CAST(cases AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'hospitalizations' AS x, 'hospitalizations' AS y, regr_count(CAST(hospitalizations AS DOUBLE), CAST(hospitalizations AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(hospitalizations AS DOUBLE), CAST(hospitalizations AS DOUBLE)) >= 2 AND regr_sxx(CAST(hospitalizations AS DOUBLE), CAST(hospitalizations AS DOUBLE)) > 0 AND regr_syy(CAST(hospitalizations AS DOUBLE), CAST(hospitalizations AS DOUBLE)) > 0 THEN CAST(round_even(1.0, 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'hospitalizations' AS x, 'deaths' AS y, regr_count(CAST(hospitalizations AS DOUBLE), CAST(deaths AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(hospitalizations AS DOUBLE), CAST(deaths AS DOUBLE)) >= 2 AND regr_sxx(CAST(hospitalizations AS DOUBLE), CAST(deaths AS DOUBLE)) > 0 AND regr_syy(CAST(hospitalizations AS DOUBLE), CAST(deaths AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(hospitalizations AS DOUBLE), CAST(deaths AS DOUBLE)) / sqrt(regr_sxx(CAST(hospitalizations AS DOUBLE), CAST(deaths AS DOUBLE)) * regr_syy(CAST(hospitalizations AS DOUBLE), CAST(deaths AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'hospitalizations' AS x, 'Total_Nonfarm' AS y, regr_count(CAST(hospitalizations AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(hospitalizations AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) >= 2 AND regr_sxx(CAST(hospitalizations AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) > 0 AND regr_syy(CAST(hospitalizations AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(hospitalizations AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) / sqrt(regr_sxx(CAST(hospitalizations AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) * regr_syy(CAST(hospitalizations AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'hospitalizations' AS x, 'Total_Private' AS y, regr_count(CAST(hospitalizations AS DOUBLE), CAST(Total_Private AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(hospitalizations AS DOUBLE), CAST(Total_Private AS DOUBLE)) >= 2 AND regr_sxx(CAST(hospitalizations AS DOUBLE), CAST(Total_Private AS DOUBLE)) > 0 AND regr_syy(CAST(hospitalizations AS DOUBLE), CAST(Total_Private AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(hospitalizations AS DOUBLE), CAST(Total_Private AS DOUBLE)) / sqrt(regr_sxx(CAST(hospitalizations AS DOUBLE), CAST(Total_Private AS DOUBLE)) * regr_syy(CAST(hospitalizations AS DOUBLE), CAST(Total_Private AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'hospitalizations' AS x, 'Educational_and_Health_Services' AS y, regr_count(CAST(hospitalizations AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(hospitalizations AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) >= 2 AND regr_sxx(CAST(hospitalizations AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) > 0 AND regr_syy(CAST(hospitalizations AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(hospitalizations AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) / sqrt(regr_sxx(CAST(hospitalizations AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) * regr_syy(CAST(hospitalizations AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'hospitalizations' AS x, 'Professional_and_Business_Services' AS y, regr_count(CAST(hospitalizations AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(hospitalizations AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) >= 2 AND regr_sxx(CAST(hospitalizations AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) > 0 AND regr_syy(CAST(hospitalizations AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(hospitalizations AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) / sqrt(regr_sxx(CAST(hospitalizations AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) * regr_syy(CAST(hospitalizations AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'hospitalizations' AS x, 'Financial_Activities' AS y, regr_count(CAST(hospitalizations AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(hospitalizations AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) >= 2 AND regr_sxx(CAST(hospitalizations AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) > 0 AND regr_syy(CAST(hospitalizations AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(hospitalizations AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) / sqrt(regr_sxx(CAST(hospitalizations AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) * regr_syy(CAST(hospitalizations AS DOUBLE), CAST(Financial_Activities AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'hospitalizations' AS x, 'Leisure_and_Hospitality' AS y, regr_count(CAST(hospitalizations AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(hospitalizations AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) >= 2 AND regr_sxx(CAST(hospitalizations AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) > 0 AND regr_syy(CAST(hospitalizations AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(hospitalizations AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) / sqrt(regr_sxx(CAST(hospitalizations AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) * regr_syy(CAST(hospitalizations AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'hospitalizations' AS x, 'Retail_Trade' AS y, regr_count(CAST(hospitalizations AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(hospitalizations AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) >= 2 AND regr_sxx(CAST(hospitalizations AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) > 0 AND regr_syy(CAST(hospitalizations AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(hospitalizations AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) / sqrt(regr_sxx(CAST(hospitalizations AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) * regr_syy(CAST(hospitalizations AS DOUBLE), CAST(Retail_Trade AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'deaths' AS x, 'cases' AS y, regr_count(CAST(deaths AS DOUBLE), CAST(cases AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(deaths AS DOUBLE), CAST(cases AS DOUBLE)) >= 2 AND regr_sxx(CAST(deaths AS DOUBLE), CAST(cases AS DOUBLE)) > 0 AND regr_syy(CAST(deaths AS DOUBLE), CAST(cases AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(deaths AS DOUBLE), CAST(cases AS DOUBLE)) / sqrt(regr_sxx(CAST(deaths AS DOUBLE), CAST(cases AS DOUBLE)) * regr_syy(CAST(deaths AS DOUBLE), CAST(cases AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'deaths' AS x, 'hospitalizations' AS y, regr_count(CAST(deaths AS DOUBLE), CAST(hospitalizations AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(deaths AS DOUBLE), CAST(hospitalizations AS DOUBLE)) >= 2 AND regr_sxx(CAST(deaths AS DOUBLE), CAST(hospitalizations AS DOUBLE)) > 0 AND regr_syy(CAST(deaths AS DOUBLE), CAST(hospitalizations AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(deaths AS DOUBLE), CAST(hospitalizations AS DOUBLE)) / sqrt(regr_sxx(CAST(deaths AS DOUBLE), CAST(hospitalizations AS DOUBLE)) * regr_syy(CAST(deaths AS DOUBLE), CAST(hospitalizations AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'deaths' AS x, 'deaths' AS y, regr_count(CAST(deaths AS DOUBLE), CAST(deaths AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(deaths AS DOUBLE), CAST(deaths AS DOUBLE)) >= 2 AND regr_sxx(CAST(deaths AS DOUBLE), CAST(deaths AS DOUBLE)) > 0 AND regr_syy(CAST(deaths AS DOUBLE), CAST(deaths AS DOUBLE)) > 0 THEN CAST(round_even(1.0, 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'deaths' AS x, 'Total_Nonfarm' AS y, regr_count(CAST(deaths AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(deaths AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) >= 2 AND regr_sxx(CAST(deaths AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) > 0 AND regr_syy(CAST(deaths AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(deaths AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) / sqrt(regr_sxx(CAST(deaths AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) * regr_syy(CAST(deaths AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'deaths' AS x, 'Total_Private' AS y, regr_count(CAST(deaths AS DOUBLE), CAST(Total_Private AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(deaths AS DOUBLE), CAST(Total_Private AS DOUBLE)) >= 2 AND regr_sxx(CAST(deaths AS DOUBLE), CAST(Total_Private AS DOUBLE)) > 0 AND regr_syy(CAST(deaths AS DOUBLE), CAST(Total_Private AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(deaths AS DOUBLE), CAST(Total_Private AS DOUBLE)) / sqrt(regr_sxx(CAST(deaths AS DOUBLE), CAST(Total_Private AS DOUBLE)) * regr_syy(CAST(deaths AS DOUBLE), CAST(Total_Private AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'deaths' AS x, 'Educational_and_Health_Services' AS y, regr_count(CAST(deaths AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(deaths AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) >= 2 AND regr_sxx(CAST(deaths AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) > 0 AND regr_syy(CAST(deaths AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(deaths AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) / sqrt(regr_sxx(CAST(deaths AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) * regr_syy(CAST(deaths AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'deaths' AS x, 'Professional_and_Business_Services' AS y, regr_count(CAST(deaths AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(deaths AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) >= 2 AND regr_sxx(CAST(deaths AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) > 0 AND regr_syy(CAST(deaths AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(deaths AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) / sqrt(regr_sxx(CAST(deaths AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) * regr_syy(CAST(deaths AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'deaths' AS x, 'Financial_Activities' AS y, regr_count(CAST(deaths AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(deaths AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) >= 2 AND regr_sxx(CAST(deaths AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) > 0 AND regr_syy(CAST(deaths AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(deaths AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) / sqrt(regr_sxx(CAST(deaths AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) * regr_syy(CAST(deaths AS DOUBLE), CAST(Financial_Activities AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'deaths' AS x, 'Leisure_and_Hospitality' AS y, regr_count(CAST(deaths AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(deaths AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) >= 2 AND regr_sxx(CAST(deaths AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) > 0 AND regr_syy(CAST(deaths AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(deaths AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) / sqrt(regr_sxx(CAST(deaths AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) * regr_syy(CAST(deaths AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'deaths' AS x, 'Retail_Trade' AS y, regr_count(CAST(deaths AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(deaths AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) >= 2 AND regr_sxx(CAST(deaths AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) > 0 AND regr_syy(CAST(deaths AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(deaths AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) / sqrt(regr_sxx(CAST(deaths AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) * regr_syy(CAST(deaths AS DOUBLE), CAST(Retail_Trade AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Total_Nonfarm' AS x, 'cases' AS y, regr_count(CAST(Total_Nonfarm AS DOUBLE), CAST(cases AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Total_Nonfarm AS DOUBLE), CAST(cases AS DOUBLE)) >= 2 AND regr_sxx(CAST(Total_Nonfarm AS DOUBLE), CAST(cases AS DOUBLE)) > 0 AND regr_syy(CAST(Total_Nonfarm AS DOUBLE), CAST(cases AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Total_Nonfarm AS DOUBLE), CAST(cases AS DOUBLE)) / sqrt(regr_sxx(CAST(Total_Nonfarm AS DOUBLE), CAST(cases AS DOUBLE)) * regr_syy(CAST(Total_Nonfarm AS DOUBLE), CAST(cases AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Total_Nonfarm' AS x, 'hospitalizations' AS y, regr_count(CAST(Total_Nonfarm AS DOUBLE), CAST(hospitalizations AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Total_Nonfarm AS DOUBLE), CAST(hospitalizations AS DOUBLE)) >= 2 AND regr_sxx(CAST(Total_Nonfarm AS DOUBLE), CAST(hospitalizations AS DOUBLE)) > 0 AND regr_syy(CAST(Total_Nonfarm AS DOUBLE), CAST(hospitalizations AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Total_Nonfarm AS DOUBLE), CAST(hospitalizations AS DOUBLE)) / sqrt(regr_sxx(CAST(Total_Nonfarm AS DOUBLE), CAST(hospitalizations AS DOUBLE)) * regr_syy(CAST(Total_Nonfarm AS DOUBLE), CAST(hospitalizations AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Total_Nonfarm' AS x, 'deaths' AS y, regr_count(CAST(Total_Nonfarm AS DOUBLE), CAST(deaths AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Total_Nonfarm AS DOUBLE), CAST(deaths AS DOUBLE)) >= 2 AND regr_sxx(CAST(Total_Nonfarm AS DOUBLE), CAST(deaths AS DOUBLE)) > 0 AND regr_syy(CAST(Total_Nonfarm AS DOUBLE), CAST(deaths AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Total_Nonfarm AS DOUBLE), CAST(deaths AS DOUBLE)) / sqrt(regr_sxx(CAST(Total_Nonfarm AS DOUBLE), CAST(deaths AS DOUBLE)) * regr_syy(CAST(Total_Nonfarm AS DOUBLE), CAST(deaths AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Total_Nonfarm' AS x, 'Total_Nonfarm' AS y, regr_count(CAST(Total_Nonfarm AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Total_Nonfarm AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) >= 2 AND regr_sxx(CAST(Total_Nonfarm AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) > 0 AND regr_syy(CAST(Total_Nonfarm AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) > 0 THEN CAST(round_even(1.0, 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Total_Nonfarm' AS x, 'Total_Private' AS y, regr_count(CAST(Total_Nonfarm AS DOUBLE), CAST(Total_Private AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Total_Nonfarm AS DOUBLE), CAST(Total_Private AS DOUBLE)) >= 2 AND regr_sxx(CAST(Total_Nonfarm AS DOUBLE), CAST(Total_Private AS DOUBLE)) > 0 AND regr_syy(CAST(Total_Nonfarm AS DOUBLE), CAST(Total_Private AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Total_Nonfarm AS DOUBLE), CAST(Total_Private AS DOUBLE)) / sqrt(regr_sxx(CAST(Total_Nonfarm AS DOUBLE), CAST(Total_Private AS DOUBLE)) * regr_syy(CAST(Total_Nonfarm AS DOUBLE), CAST(Total_Private AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Total_Nonfarm' AS x, 'Educational_and_Health_Services' AS y, regr_count(CAST(Total_Nonfarm AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Total_Nonfarm AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) >= 2 AND regr_sxx(CAST(Total_Nonfarm AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) > 0 AND regr_syy(CAST(Total_Nonfarm AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Total_Nonfarm AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) / sqrt(regr_sxx(CAST(Total_Nonfarm AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) * regr_syy(CAST(Total_Nonfarm AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Total_Nonfarm' AS x, 'Professional_and_Business_Services' AS y, regr_count(CAST(Total_Nonfarm AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Total_Nonfarm AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) >= 2 AND regr_sxx(CAST(Total_Nonfarm AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) > 0 AND regr_syy(CAST(Total_Nonfarm AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Total_Nonfarm AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) / sqrt(regr_sxx(CAST(Total_Nonfarm AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) * regr_syy(CAST(Total_Nonfarm AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Total_Nonfarm' AS x, 'Financial_Activities' AS y, regr_count(CAST(Total_Nonfarm AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Total_Nonfarm AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) >= 2 AND regr_sxx(CAST(Total_Nonfarm AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) > 0 AND regr_syy(CAST(Total_Nonfarm AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Total_Nonfarm AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) / sqrt(regr_sxx(CAST(Total_Nonfarm AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) * regr_syy(CAST(Total_Nonfarm AS DOUBLE), CAST(Financial_Activities AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Total_Nonfarm' AS x, 'Leisure_and_Hospitality' AS y, regr_count(CAST(Total_Nonfarm AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Total_Nonfarm AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) >= 2 AND regr_sxx(CAST(Total_Nonfarm AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) > 0 AND regr_syy(CAST(Total_Nonfarm AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Total_Nonfarm AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) / sqrt(regr_sxx(CAST(Total_Nonfarm AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) * regr_syy(CAST(Total_Nonfarm AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Total_Nonfarm' AS x, 'Retail_Trade' AS y, regr_count(CAST(Total_Nonfarm AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Total_Nonfarm AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) >= 2 AND regr_sxx(CAST(Total_Nonfarm AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) > 0 AND regr_syy(CAST(Total_Nonfarm AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Total_Nonfarm AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) / sqrt(regr_sxx(CAST(Total_Nonfarm AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) * regr_syy(CAST(Total_Nonfarm AS DOUBLE), CAST(Retail_Trade AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Total_Private' AS x, 'cases' AS y, regr_count(CAST(Total_Private AS DOUBLE), CAST(cases AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Total_Private AS DOUBLE), CAST(cases AS DOUBLE)) >= 2 AND regr_sxx(CAST(Total_Private AS DOUBLE), CAST(cases AS DOUBLE)) > 0 AND regr_syy(CAST(Total_Private AS DOUBLE), CAST(cases AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Total_Private AS DOUBLE), CAST(cases AS DOUBLE)) / sqrt(regr_sxx(CAST(Total_Private AS DOUBLE), CAST(cases AS DOUBLE)) * regr_syy(CAST(Total_Private AS DOUBLE), CAST(cases AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Total_Private' AS x, 'hospitalizations' AS y, regr_count(CAST(Total_Private AS DOUBLE), CAST(hospitalizations AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Total_Private AS DOUBLE), CAST(hospitalizations AS DOUBLE)) >= 2 AND regr_sxx(CAST(Total_Private AS DOUBLE), CAST(hospitalizations AS DOUBLE)) > 0 AND regr_syy(CAST(Total_Private AS DOUBLE), CAST(hospitalizations AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Total_Private AS DOUBLE), CAST(hospitalizations AS DOUBLE)) / sqrt(regr_sxx(CAST(Total_Private AS DOUBLE), CAST(hospitalizations AS DOUBLE)) * regr_syy(CAST(Total_Private AS DOUBLE), CAST(hospitalizations AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Total_Private' AS x, 'deaths' AS y, regr_count(CAST(Total_Private AS DOUBLE), CAST(deaths AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Total_Private AS DOUBLE), CAST(deaths AS DOUBLE)) >= 2 AND regr_sxx(CAST(Total_Private AS DOUBLE), CAST(deaths AS DOUBLE)) > 0 AND regr_syy(CAST(Total_Private AS DOUBLE), CAST(deaths AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Total_Private AS DOUBLE), CAST(deaths AS DOUBLE)) / sqrt(regr_sxx(CAST(Total_Private AS DOUBLE), CAST(deaths AS DOUBLE)) * regr_syy(CAST(Total_Private AS DOUBLE), CAST(deaths AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Total_Private' AS x, 'Total_Nonfarm' AS y, regr_count(CAST(Total_Private AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Total_Private AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) >= 2 AND regr_sxx(CAST(Total_Private AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) > 0 AND regr_syy(CAST(Total_Private AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Total_Private AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) / sqrt(regr_sxx(CAST(Total_Private AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) * regr_syy(CAST(Total_Private AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Total_Private' AS x, 'Total_Private' AS y, regr_count(CAST(Total_Private AS DOUBLE), CAST(Total_Private AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Total_Private AS DOUBLE), CAST(Total_Private AS DOUBLE)) >= 2 AND regr_sxx(CAST(Total_Private AS DOUBLE), CAST(Total_Private AS DOUBLE)) > 0 AND regr_syy(CAST(Total_Private AS DOUBLE), CAST(Total_Private AS DOUBLE)) > 0 THEN CAST(round_even(1.0, 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Total_Private' AS x, 'Educational_and_Health_Services' AS y, regr_count(CAST(Total_Private AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Total_Private AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) >= 2 AND regr_sxx(CAST(Total_Private AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) > 0 AND regr_syy(CAST(Total_Private AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Total_Private AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) / sqrt(regr_sxx(CAST(Total_Private AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) * regr_syy(CAST(Total_Private AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Total_Private' AS x, 'Professional_and_Business_Services' AS y, regr_count(CAST(Total_Private AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Total_Private AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) >= 2 AND regr_sxx(CAST(Total_Private AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) > 0 AND regr_syy(CAST(Total_Private AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Total_Private AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) / sqrt(regr_sxx(CAST(Total_Private AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) * regr_syy(CAST(Total_Private AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Total_Private' AS x, 'Financial_Activities' AS y, regr_count(CAST(Total_Private AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Total_Private AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) >= 2 AND regr_sxx(CAST(Total_Private AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) > 0 AND regr_syy(CAST(Total_Private AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Total_Private AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) / sqrt(regr_sxx(CAST(Total_Private AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) * regr_syy(CAST(Total_Private AS DOUBLE), CAST(Financial_Activities AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Total_Private' AS x, 'Leisure_and_Hospitality' AS y, regr_count(CAST(Total_Private AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Total_Private AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) >= 2 AND regr_sxx(CAST(Total_Private AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) > 0 AND regr_syy(CAST(Total_Private AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Total_Private AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) / sqrt(regr_sxx(CAST(Total_Private AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) * regr_syy(CAST(Total_Private AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Total_Private' AS x, 'Retail_Trade' AS y, regr_count(CAST(Total_Private AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Total_Private AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) >= 2 AND regr_sxx(CAST(Total_Private AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) > 0 AND regr_syy(CAST(Total_Private AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Total_Private AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) / sqrt(regr_sxx(CAST(Total_Private AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) * regr_syy(CAST(Total_Private AS DOUBLE), CAST(Retail_Trade AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Educational_and_Health_Services' AS x, 'cases' AS y, regr_count(CAST(Educational_and_Health_Services AS DOUBLE), CAST(cases AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Educational_and_Health_Services AS DOUBLE), CAST(cases AS DOUBLE)) >= 2 AND regr_sxx(CAST(Educational_and_Health_Services AS DOUBLE), CAST(cases AS DOUBLE)) > 0 AND regr_syy(CAST(Educational_and_Health_Services AS DOUBLE), CAST(cases AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Educational_and_Health_Services AS DOUBLE), CAST(cases AS DOUBLE)) / sqrt(regr_sxx(CAST(Educational_and_Health_Services AS DOUBLE), CAST(cases AS DOUBLE)) * regr_syy(CAST(Educational_and_Health_Services AS DOUBLE), CAST(cases AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Educational_and_Health_Services' AS x, 'hospitalizations' AS y, regr_count(CAST(Educational_and_Health_Services AS DOUBLE), CAST(hospitalizations AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Educational_and_Health_Services AS DOUBLE), CAST(hospitalizations AS DOUBLE)) >= 2 AND regr_sxx(CAST(Educational_and_Health_Services AS DOUBLE), CAST(hospitalizations AS DOUBLE)) > 0 AND regr_syy(CAST(Educational_and_Health_Services AS DOUBLE), CAST(hospitalizations AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Educational_and_Health_Services AS DOUBLE), CAST(hospitalizations AS DOUBLE)) / sqrt(regr_sxx(CAST(Educational_and_Health_Services AS DOUBLE), CAST(hospitalizations AS DOUBLE)) * regr_syy(CAST(Educational_and_Health_Services AS DOUBLE), CAST(hospitalizations AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Educational_and_Health_Services' AS x, 'deaths' AS y, regr_count(CAST(Educational_and_Health_Services AS DOUBLE), CAST(deaths AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Educational_and_Health_Services AS DOUBLE), CAST(deaths AS DOUBLE)) >= 2 AND regr_sxx(CAST(Educational_and_Health_Services AS DOUBLE), CAST(deaths AS DOUBLE)) > 0 AND regr_syy(CAST(Educational_and_Health_Services AS DOUBLE), CAST(deaths AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Educational_and_Health_Services AS DOUBLE), CAST(deaths AS DOUBLE)) / sqrt(regr_sxx(CAST(Educational_and_Health_Services AS DOUBLE), CAST(deaths AS DOUBLE)) * regr_syy(CAST(Educational_and_Health_Services AS DOUBLE), CAST(deaths AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Educational_and_Health_Services' AS x, 'Total_Nonfarm' AS y, regr_count(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) >= 2 AND regr_sxx(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) > 0 AND regr_syy(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) / sqrt(regr_sxx(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) * regr_syy(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Educational_and_Health_Services' AS x, 'Total_Private' AS y, regr_count(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Total_Private AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Total_Private AS DOUBLE)) >= 2 AND regr_sxx(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Total_Private AS DOUBLE)) > 0 AND regr_syy(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Total_Private AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Total_Private AS DOUBLE)) / sqrt(regr_sxx(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Total_Private AS DOUBLE)) * regr_syy(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Total_Private AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Educational_and_Health_Services' AS x, 'Educational_and_Health_Services' AS y, regr_count(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) >= 2 AND regr_sxx(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) > 0 AND regr_syy(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) > 0 THEN CAST(round_even(1.0, 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Educational_and_Health_Services' AS x, 'Professional_and_Business_Services' AS y, regr_count(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) >= 2 AND regr_sxx(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) > 0 AND regr_syy(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) / sqrt(regr_sxx(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) * regr_syy(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Educational_and_Health_Services' AS x, 'Financial_Activities' AS y, regr_count(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) >= 2 AND regr_sxx(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) > 0 AND regr_syy(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) / sqrt(regr_sxx(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) * regr_syy(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Financial_Activities AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Educational_and_Health_Services' AS x, 'Leisure_and_Hospitality' AS y, regr_count(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) >= 2 AND regr_sxx(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) > 0 AND regr_syy(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) / sqrt(regr_sxx(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) * regr_syy(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Educational_and_Health_Services' AS x, 'Retail_Trade' AS y, regr_count(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) >= 2 AND regr_sxx(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) > 0 AND regr_syy(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) / sqrt(regr_sxx(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) * regr_syy(CAST(Educational_and_Health_Services AS DOUBLE), CAST(Retail_Trade AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Professional_and_Business_Services' AS x, 'cases' AS y, regr_count(CAST(Professional_and_Business_Services AS DOUBLE), CAST(cases AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Professional_and_Business_Services AS DOUBLE), CAST(cases AS DOUBLE)) >= 2 AND regr_sxx(CAST(Professional_and_Business_Services AS DOUBLE), CAST(cases AS DOUBLE)) > 0 AND regr_syy(CAST(Professional_and_Business_Services AS DOUBLE), CAST(cases AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Professional_and_Business_Services AS DOUBLE), CAST(cases AS DOUBLE)) / sqrt(regr_sxx(CAST(Professional_and_Business_Services AS DOUBLE), CAST(cases AS DOUBLE)) * regr_syy(CAST(Professional_and_Business_Services AS DOUBLE), CAST(cases AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Professional_and_Business_Services' AS x, 'hospitalizations' AS y, regr_count(CAST(Professional_and_Business_Services AS DOUBLE), CAST(hospitalizations AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Professional_and_Business_Services AS DOUBLE), CAST(hospitalizations AS DOUBLE)) >= 2 AND regr_sxx(CAST(Professional_and_Business_Services AS DOUBLE), CAST(hospitalizations AS DOUBLE)) > 0 AND regr_syy(CAST(Professional_and_Business_Services AS DOUBLE), CAST(hospitalizations AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Professional_and_Business_Services AS DOUBLE), CAST(hospitalizations AS DOUBLE)) / sqrt(regr_sxx(CAST(Professional_and_Business_Services AS DOUBLE), CAST(hospitalizations AS DOUBLE)) * regr_syy(CAST(Professional_and_Business_Services AS DOUBLE), CAST(hospitalizations AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Professional_and_Business_Services' AS x, 'deaths' AS y, regr_count(CAST(Professional_and_Business_Services AS DOUBLE), CAST(deaths AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Professional_and_Business_Services AS DOUBLE), CAST(deaths AS DOUBLE)) >= 2 AND regr_sxx(CAST(Professional_and_Business_Services AS DOUBLE), CAST(deaths AS DOUBLE)) > 0 AND regr_syy(CAST(Professional_and_Business_Services AS DOUBLE), CAST(deaths AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Professional_and_Business_Services AS DOUBLE), CAST(deaths AS DOUBLE)) / sqrt(regr_sxx(CAST(Professional_and_Business_Services AS DOUBLE), CAST(deaths AS DOUBLE)) * regr_syy(CAST(Professional_and_Business_Services AS DOUBLE), CAST(deaths AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Professional_and_Business_Services' AS x, 'Total_Nonfarm' AS y, regr_count(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) >= 2 AND regr_sxx(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) > 0 AND regr_syy(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) / sqrt(regr_sxx(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) * regr_syy(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Professional_and_Business_Services' AS x, 'Total_Private' AS y, regr_count(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Total_Private AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Total_Private AS DOUBLE)) >= 2 AND regr_sxx(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Total_Private AS DOUBLE)) > 0 AND regr_syy(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Total_Private AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Total_Private AS DOUBLE)) / sqrt(regr_sxx(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Total_Private AS DOUBLE)) * regr_syy(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Total_Private AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Professional_and_Business_Services' AS x, 'Educational_and_Health_Services' AS y, regr_count(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) >= 2 AND regr_sxx(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) > 0 AND regr_syy(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) / sqrt(regr_sxx(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) * regr_syy(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Professional_and_Business_Services' AS x, 'Professional_and_Business_Services' AS y, regr_count(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) >= 2 AND regr_sxx(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) > 0 AND regr_syy(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) > 0 THEN CAST(round_even(1.0, 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Professional_and_Business_Services' AS x, 'Financial_Activities' AS y, regr_count(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) >= 2 AND regr_sxx(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) > 0 AND regr_syy(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) / sqrt(regr_sxx(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) * regr_syy(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Financial_Activities AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Professional_and_Business_Services' AS x, 'Leisure_and_Hospitality' AS y, regr_count(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) >= 2 AND regr_sxx(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) > 0 AND regr_syy(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) / sqrt(regr_sxx(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) * regr_syy(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Professional_and_Business_Services' AS x, 'Retail_Trade' AS y, regr_count(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) >= 2 AND regr_sxx(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) > 0 AND regr_syy(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) / sqrt(regr_sxx(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) * regr_syy(CAST(Professional_and_Business_Services AS DOUBLE), CAST(Retail_Trade AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Financial_Activities' AS x, 'cases' AS y, regr_count(CAST(Financial_Activities AS DOUBLE), CAST(cases AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Financial_Activities AS DOUBLE), CAST(cases AS DOUBLE)) >= 2 AND regr_sxx(CAST(Financial_Activities AS DOUBLE), CAST(cases AS DOUBLE)) > 0 AND regr_syy(CAST(Financial_Activities AS DOUBLE), CAST(cases AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Financial_Activities AS DOUBLE), CAST(cases AS DOUBLE)) / sqrt(regr_sxx(CAST(Financial_Activities AS DOUBLE), CAST(cases AS DOUBLE)) * regr_syy(CAST(Financial_Activities AS DOUBLE), CAST(cases AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Financial_Activities' AS x, 'hospitalizations' AS y, regr_count(CAST(Financial_Activities AS DOUBLE), CAST(hospitalizations AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Financial_Activities AS DOUBLE), CAST(hospitalizations AS DOUBLE)) >= 2 AND regr_sxx(CAST(Financial_Activities AS DOUBLE), CAST(hospitalizations AS DOUBLE)) > 0 AND regr_syy(CAST(Financial_Activities AS DOUBLE), CAST(hospitalizations AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Financial_Activities AS DOUBLE), CAST(hospitalizations AS DOUBLE)) / sqrt(regr_sxx(CAST(Financial_Activities AS DOUBLE), CAST(hospitalizations AS DOUBLE)) * regr_syy(CAST(Financial_Activities AS DOUBLE), CAST(hospitalizations AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Financial_Activities' AS x, 'deaths' AS y, regr_count(CAST(Financial_Activities AS DOUBLE), CAST(deaths AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Financial_Activities AS DOUBLE), CAST(deaths AS DOUBLE)) >= 2 AND regr_sxx(CAST(Financial_Activities AS DOUBLE), CAST(deaths AS DOUBLE)) > 0 AND regr_syy(CAST(Financial_Activities AS DOUBLE), CAST(deaths AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Financial_Activities AS DOUBLE), CAST(deaths AS DOUBLE)) / sqrt(regr_sxx(CAST(Financial_Activities AS DOUBLE), CAST(deaths AS DOUBLE)) * regr_syy(CAST(Financial_Activities AS DOUBLE), CAST(deaths AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Financial_Activities' AS x, 'Total_Nonfarm' AS y, regr_count(CAST(Financial_Activities AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Financial_Activities AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) >= 2 AND regr_sxx(CAST(Financial_Activities AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) > 0 AND regr_syy(CAST(Financial_Activities AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Financial_Activities AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) / sqrt(regr_sxx(CAST(Financial_Activities AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) * regr_syy(CAST(Financial_Activities AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Financial_Activities' AS x, 'Total_Private' AS y, regr_count(CAST(Financial_Activities AS DOUBLE), CAST(Total_Private AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Financial_Activities AS DOUBLE), CAST(Total_Private AS DOUBLE)) >= 2 AND regr_sxx(CAST(Financial_Activities AS DOUBLE), CAST(Total_Private AS DOUBLE)) > 0 AND regr_syy(CAST(Financial_Activities AS DOUBLE), CAST(Total_Private AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Financial_Activities AS DOUBLE), CAST(Total_Private AS DOUBLE)) / sqrt(regr_sxx(CAST(Financial_Activities AS DOUBLE), CAST(Total_Private AS DOUBLE)) * regr_syy(CAST(Financial_Activities AS DOUBLE), CAST(Total_Private AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Financial_Activities' AS x, 'Educational_and_Health_Services' AS y, regr_count(CAST(Financial_Activities AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Financial_Activities AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) >= 2 AND regr_sxx(CAST(Financial_Activities AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) > 0 AND regr_syy(CAST(Financial_Activities AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Financial_Activities AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) / sqrt(regr_sxx(CAST(Financial_Activities AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) * regr_syy(CAST(Financial_Activities AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Financial_Activities' AS x, 'Professional_and_Business_Services' AS y, regr_count(CAST(Financial_Activities AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Financial_Activities AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) >= 2 AND regr_sxx(CAST(Financial_Activities AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) > 0 AND regr_syy(CAST(Financial_Activities AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Financial_Activities AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) / sqrt(regr_sxx(CAST(Financial_Activities AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) * regr_syy(CAST(Financial_Activities AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Financial_Activities' AS x, 'Financial_Activities' AS y, regr_count(CAST(Financial_Activities AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Financial_Activities AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) >= 2 AND regr_sxx(CAST(Financial_Activities AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) > 0 AND regr_syy(CAST(Financial_Activities AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) > 0 THEN CAST(round_even(1.0, 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Financial_Activities' AS x, 'Leisure_and_Hospitality' AS y, regr_count(CAST(Financial_Activities AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Financial_Activities AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) >= 2 AND regr_sxx(CAST(Financial_Activities AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) > 0 AND regr_syy(CAST(Financial_Activities AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Financial_Activities AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) / sqrt(regr_sxx(CAST(Financial_Activities AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) * regr_syy(CAST(Financial_Activities AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Financial_Activities' AS x, 'Retail_Trade' AS y, regr_count(CAST(Financial_Activities AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Financial_Activities AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) >= 2 AND regr_sxx(CAST(Financial_Activities AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) > 0 AND regr_syy(CAST(Financial_Activities AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Financial_Activities AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) / sqrt(regr_sxx(CAST(Financial_Activities AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) * regr_syy(CAST(Financial_Activities AS DOUBLE), CAST(Retail_Trade AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Leisure_and_Hospitality' AS x, 'cases' AS y, regr_count(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(cases AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(cases AS DOUBLE)) >= 2 AND regr_sxx(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(cases AS DOUBLE)) > 0 AND regr_syy(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(cases AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(cases AS DOUBLE)) / sqrt(regr_sxx(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(cases AS DOUBLE)) * regr_syy(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(cases AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Leisure_and_Hospitality' AS x, 'hospitalizations' AS y, regr_count(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(hospitalizations AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(hospitalizations AS DOUBLE)) >= 2 AND regr_sxx(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(hospitalizations AS DOUBLE)) > 0 AND regr_syy(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(hospitalizations AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(hospitalizations AS DOUBLE)) / sqrt(regr_sxx(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(hospitalizations AS DOUBLE)) * regr_syy(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(hospitalizations AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Leisure_and_Hospitality' AS x, 'deaths' AS y, regr_count(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(deaths AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(deaths AS DOUBLE)) >= 2 AND regr_sxx(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(deaths AS DOUBLE)) > 0 AND regr_syy(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(deaths AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(deaths AS DOUBLE)) / sqrt(regr_sxx(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(deaths AS DOUBLE)) * regr_syy(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(deaths AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Leisure_and_Hospitality' AS x, 'Total_Nonfarm' AS y, regr_count(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) >= 2 AND regr_sxx(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) > 0 AND regr_syy(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) / sqrt(regr_sxx(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) * regr_syy(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Leisure_and_Hospitality' AS x, 'Total_Private' AS y, regr_count(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Total_Private AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Total_Private AS DOUBLE)) >= 2 AND regr_sxx(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Total_Private AS DOUBLE)) > 0 AND regr_syy(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Total_Private AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Total_Private AS DOUBLE)) / sqrt(regr_sxx(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Total_Private AS DOUBLE)) * regr_syy(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Total_Private AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Leisure_and_Hospitality' AS x, 'Educational_and_Health_Services' AS y, regr_count(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) >= 2 AND regr_sxx(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) > 0 AND regr_syy(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) / sqrt(regr_sxx(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) * regr_syy(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Leisure_and_Hospitality' AS x, 'Professional_and_Business_Services' AS y, regr_count(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) >= 2 AND regr_sxx(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) > 0 AND regr_syy(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) / sqrt(regr_sxx(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) * regr_syy(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Leisure_and_Hospitality' AS x, 'Financial_Activities' AS y, regr_count(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) >= 2 AND regr_sxx(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) > 0 AND regr_syy(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) / sqrt(regr_sxx(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) * regr_syy(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Financial_Activities AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Leisure_and_Hospitality' AS x, 'Leisure_and_Hospitality' AS y, regr_count(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) >= 2 AND regr_sxx(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) > 0 AND regr_syy(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) > 0 THEN CAST(round_even(1.0, 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Leisure_and_Hospitality' AS x, 'Retail_Trade' AS y, regr_count(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) >= 2 AND regr_sxx(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) > 0 AND regr_syy(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) / sqrt(regr_sxx(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) * regr_syy(CAST(Leisure_and_Hospitality AS DOUBLE), CAST(Retail_Trade AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Retail_Trade' AS x, 'cases' AS y, regr_count(CAST(Retail_Trade AS DOUBLE), CAST(cases AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Retail_Trade AS DOUBLE), CAST(cases AS DOUBLE)) >= 2 AND regr_sxx(CAST(Retail_Trade AS DOUBLE), CAST(cases AS DOUBLE)) > 0 AND regr_syy(CAST(Retail_Trade AS DOUBLE), CAST(cases AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Retail_Trade AS DOUBLE), CAST(cases AS DOUBLE)) / sqrt(regr_sxx(CAST(Retail_Trade AS DOUBLE), CAST(cases AS DOUBLE)) * regr_syy(CAST(Retail_Trade AS DOUBLE), CAST(cases AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Retail_Trade' AS x, 'hospitalizations' AS y, regr_count(CAST(Retail_Trade AS DOUBLE), CAST(hospitalizations AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Retail_Trade AS DOUBLE), CAST(hospitalizations AS DOUBLE)) >= 2 AND regr_sxx(CAST(Retail_Trade AS DOUBLE), CAST(hospitalizations AS DOUBLE)) > 0 AND regr_syy(CAST(Retail_Trade AS DOUBLE), CAST(hospitalizations AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Retail_Trade AS DOUBLE), CAST(hospitalizations AS DOUBLE)) / sqrt(regr_sxx(CAST(Retail_Trade AS DOUBLE), CAST(hospitalizations AS DOUBLE)) * regr_syy(CAST(Retail_Trade AS DOUBLE), CAST(hospitalizations AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Retail_Trade' AS x, 'deaths' AS y, regr_count(CAST(Retail_Trade AS DOUBLE), CAST(deaths AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Retail_Trade AS DOUBLE), CAST(deaths AS DOUBLE)) >= 2 AND regr_sxx(CAST(Retail_Trade AS DOUBLE), CAST(deaths AS DOUBLE)) > 0 AND regr_syy(CAST(Retail_Trade AS DOUBLE), CAST(deaths AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Retail_Trade AS DOUBLE), CAST(deaths AS DOUBLE)) / sqrt(regr_sxx(CAST(Retail_Trade AS DOUBLE), CAST(deaths AS DOUBLE)) * regr_syy(CAST(Retail_Trade AS DOUBLE), CAST(deaths AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Retail_Trade' AS x, 'Total_Nonfarm' AS y, regr_count(CAST(Retail_Trade AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Retail_Trade AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) >= 2 AND regr_sxx(CAST(Retail_Trade AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) > 0 AND regr_syy(CAST(Retail_Trade AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Retail_Trade AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) / sqrt(regr_sxx(CAST(Retail_Trade AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE)) * regr_syy(CAST(Retail_Trade AS DOUBLE), CAST(Total_Nonfarm AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Retail_Trade' AS x, 'Total_Private' AS y, regr_count(CAST(Retail_Trade AS DOUBLE), CAST(Total_Private AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Retail_Trade AS DOUBLE), CAST(Total_Private AS DOUBLE)) >= 2 AND regr_sxx(CAST(Retail_Trade AS DOUBLE), CAST(Total_Private AS DOUBLE)) > 0 AND regr_syy(CAST(Retail_Trade AS DOUBLE), CAST(Total_Private AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Retail_Trade AS DOUBLE), CAST(Total_Private AS DOUBLE)) / sqrt(regr_sxx(CAST(Retail_Trade AS DOUBLE), CAST(Total_Private AS DOUBLE)) * regr_syy(CAST(Retail_Trade AS DOUBLE), CAST(Total_Private AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Retail_Trade' AS x, 'Educational_and_Health_Services' AS y, regr_count(CAST(Retail_Trade AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Retail_Trade AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) >= 2 AND regr_sxx(CAST(Retail_Trade AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) > 0 AND regr_syy(CAST(Retail_Trade AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Retail_Trade AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) / sqrt(regr_sxx(CAST(Retail_Trade AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE)) * regr_syy(CAST(Retail_Trade AS DOUBLE), CAST(Educational_and_Health_Services AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Retail_Trade' AS x, 'Professional_and_Business_Services' AS y, regr_count(CAST(Retail_Trade AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Retail_Trade AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) >= 2 AND regr_sxx(CAST(Retail_Trade AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) > 0 AND regr_syy(CAST(Retail_Trade AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Retail_Trade AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) / sqrt(regr_sxx(CAST(Retail_Trade AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE)) * regr_syy(CAST(Retail_Trade AS DOUBLE), CAST(Professional_and_Business_Services AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Retail_Trade' AS x, 'Financial_Activities' AS y, regr_count(CAST(Retail_Trade AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Retail_Trade AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) >= 2 AND regr_sxx(CAST(Retail_Trade AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) > 0 AND regr_syy(CAST(Retail_Trade AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Retail_Trade AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) / sqrt(regr_sxx(CAST(Retail_Trade AS DOUBLE), CAST(Financial_Activities AS DOUBLE)) * regr_syy(CAST(Retail_Trade AS DOUBLE), CAST(Financial_Activities AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Retail_Trade' AS x, 'Leisure_and_Hospitality' AS y, regr_count(CAST(Retail_Trade AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Retail_Trade AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) >= 2 AND regr_sxx(CAST(Retail_Trade AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) > 0 AND regr_syy(CAST(Retail_Trade AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(Retail_Trade AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) / sqrt(regr_sxx(CAST(Retail_Trade AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE)) * regr_syy(CAST(Retail_Trade AS DOUBLE), CAST(Leisure_and_Hospitality AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'Retail_Trade' AS x, 'Retail_Trade' AS y, regr_count(CAST(Retail_Trade AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(Retail_Trade AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) >= 2 AND regr_sxx(CAST(Retail_Trade AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) > 0 AND regr_syy(CAST(Retail_Trade AS DOUBLE), CAST(Retail_Trade AS DOUBLE)) > 0 THEN CAST(round_even(1.0, 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
