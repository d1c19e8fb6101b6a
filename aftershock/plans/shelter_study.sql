-- Expected rows of shelter_study, over the raw extracts registered as views.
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
rows AS (
  SELECT s.jurisdiction, s.date, e.cum_case_count, e.cum_hosp_count, e.cum_death_count, c.adults, c.children
  FROM (SELECT k.*, CAST(g.g AS DATE) AS date FROM (SELECT jurisdiction FROM shelter_daily UNION SELECT jurisdiction FROM epidemic_daily) k CROSS JOIN generate_series(DATE '2020-02-29', DATE '2020-11-23', INTERVAL 1 DAY) g(g)) s
  LEFT JOIN clean e ON e.jurisdiction = s.jurisdiction AND e.date = s.date
  LEFT JOIN census c ON c.jurisdiction = s.jurisdiction AND c.date = s.date
)
SELECT jurisdiction, 'cum_case_count' AS x, 'cum_case_count' AS y, regr_count(CAST(cum_case_count AS DOUBLE), CAST(cum_case_count AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(cum_case_count AS DOUBLE), CAST(cum_case_count AS DOUBLE)) >= 2 AND regr_sxx(CAST(cum_case_count AS DOUBLE), CAST(cum_case_count AS DOUBLE)) > 0 AND regr_syy(CAST(cum_case_count AS DOUBLE), CAST(cum_case_count AS DOUBLE)) > 0 THEN CAST(round_even(1.0, 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'cum_case_count' AS x, 'cum_hosp_count' AS y, regr_count(CAST(cum_case_count AS DOUBLE), CAST(cum_hosp_count AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(cum_case_count AS DOUBLE), CAST(cum_hosp_count AS DOUBLE)) >= 2 AND regr_sxx(CAST(cum_case_count AS DOUBLE), CAST(cum_hosp_count AS DOUBLE)) > 0 AND regr_syy(CAST(cum_case_count AS DOUBLE), CAST(cum_hosp_count AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(cum_case_count AS DOUBLE), CAST(cum_hosp_count AS DOUBLE)) / sqrt(regr_sxx(CAST(cum_case_count AS DOUBLE), CAST(cum_hosp_count AS DOUBLE)) * regr_syy(CAST(cum_case_count AS DOUBLE), CAST(cum_hosp_count AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'cum_case_count' AS x, 'cum_death_count' AS y, regr_count(CAST(cum_case_count AS DOUBLE), CAST(cum_death_count AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(cum_case_count AS DOUBLE), CAST(cum_death_count AS DOUBLE)) >= 2 AND regr_sxx(CAST(cum_case_count AS DOUBLE), CAST(cum_death_count AS DOUBLE)) > 0 AND regr_syy(CAST(cum_case_count AS DOUBLE), CAST(cum_death_count AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(cum_case_count AS DOUBLE), CAST(cum_death_count AS DOUBLE)) / sqrt(regr_sxx(CAST(cum_case_count AS DOUBLE), CAST(cum_death_count AS DOUBLE)) * regr_syy(CAST(cum_case_count AS DOUBLE), CAST(cum_death_count AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'cum_case_count' AS x, 'adults' AS y, regr_count(CAST(cum_case_count AS DOUBLE), CAST(adults AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(cum_case_count AS DOUBLE), CAST(adults AS DOUBLE)) >= 2 AND regr_sxx(CAST(cum_case_count AS DOUBLE), CAST(adults AS DOUBLE)) > 0 AND regr_syy(CAST(cum_case_count AS DOUBLE), CAST(adults AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(cum_case_count AS DOUBLE), CAST(adults AS DOUBLE)) / sqrt(regr_sxx(CAST(cum_case_count AS DOUBLE), CAST(adults AS DOUBLE)) * regr_syy(CAST(cum_case_count AS DOUBLE), CAST(adults AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'cum_case_count' AS x, 'children' AS y, regr_count(CAST(cum_case_count AS DOUBLE), CAST(children AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(cum_case_count AS DOUBLE), CAST(children AS DOUBLE)) >= 2 AND regr_sxx(CAST(cum_case_count AS DOUBLE), CAST(children AS DOUBLE)) > 0 AND regr_syy(CAST(cum_case_count AS DOUBLE), CAST(children AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(cum_case_count AS DOUBLE), CAST(children AS DOUBLE)) / sqrt(regr_sxx(CAST(cum_case_count AS DOUBLE), CAST(children AS DOUBLE)) * regr_syy(CAST(cum_case_count AS DOUBLE), CAST(children AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'cum_hosp_count' AS x, 'cum_case_count' AS y, regr_count(CAST(cum_hosp_count AS DOUBLE), CAST(cum_case_count AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(cum_hosp_count AS DOUBLE), CAST(cum_case_count AS DOUBLE)) >= 2 AND regr_sxx(CAST(cum_hosp_count AS DOUBLE), CAST(cum_case_count AS DOUBLE)) > 0 AND regr_syy(CAST(cum_hosp_count AS DOUBLE), CAST(cum_case_count AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(cum_hosp_count AS DOUBLE), CAST(cum_case_count AS DOUBLE)) / sqrt(regr_sxx(CAST(cum_hosp_count AS DOUBLE), CAST(cum_case_count AS DOUBLE)) * regr_syy(CAST(cum_hosp_count AS DOUBLE), CAST(cum_case_count AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'cum_hosp_count' AS x, 'cum_hosp_count' AS y, regr_count(CAST(cum_hosp_count AS DOUBLE), CAST(cum_hosp_count AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(cum_hosp_count AS DOUBLE), CAST(cum_hosp_count AS DOUBLE)) >= 2 AND regr_sxx(CAST(cum_hosp_count AS DOUBLE), CAST(cum_hosp_count AS DOUBLE)) > 0 AND regr_syy(CAST(cum_hosp_count AS DOUBLE), CAST(cum_hosp_count AS DOUBLE)) > 0 THEN CAST(round_even(1.0, 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'cum_hosp_count' AS x, 'cum_death_count' AS y, regr_count(CAST(cum_hosp_count AS DOUBLE), CAST(cum_death_count AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(cum_hosp_count AS DOUBLE), CAST(cum_death_count AS DOUBLE)) >= 2 AND regr_sxx(CAST(cum_hosp_count AS DOUBLE), CAST(cum_death_count AS DOUBLE)) > 0 AND regr_syy(CAST(cum_hosp_count AS DOUBLE), CAST(cum_death_count AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(cum_hosp_count AS DOUBLE), CAST(cum_death_count AS DOUBLE)) / sqrt(regr_sxx(CAST(cum_hosp_count AS DOUBLE), CAST(cum_death_count AS DOUBLE)) * regr_syy(CAST(cum_hosp_count AS DOUBLE), CAST(cum_death_count AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'cum_hosp_count' AS x, 'adults' AS y, regr_count(CAST(cum_hosp_count AS DOUBLE), CAST(adults AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(cum_hosp_count AS DOUBLE), CAST(adults AS DOUBLE)) >= 2 AND regr_sxx(CAST(cum_hosp_count AS DOUBLE), CAST(adults AS DOUBLE)) > 0 AND regr_syy(CAST(cum_hosp_count AS DOUBLE), CAST(adults AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(cum_hosp_count AS DOUBLE), CAST(adults AS DOUBLE)) / sqrt(regr_sxx(CAST(cum_hosp_count AS DOUBLE), CAST(adults AS DOUBLE)) * regr_syy(CAST(cum_hosp_count AS DOUBLE), CAST(adults AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'cum_hosp_count' AS x, 'children' AS y, regr_count(CAST(cum_hosp_count AS DOUBLE), CAST(children AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(cum_hosp_count AS DOUBLE), CAST(children AS DOUBLE)) >= 2 AND regr_sxx(CAST(cum_hosp_count AS DOUBLE), CAST(children AS DOUBLE)) > 0 AND regr_syy(CAST(cum_hosp_count AS DOUBLE), CAST(children AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(cum_hosp_count AS DOUBLE), CAST(children AS DOUBLE)) / sqrt(regr_sxx(CAST(cum_hosp_count AS DOUBLE), CAST(children AS DOUBLE)) * regr_syy(CAST(cum_hosp_count AS DOUBLE), CAST(children AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'cum_death_count' AS x, 'cum_case_count' AS y, regr_count(CAST(cum_death_count AS DOUBLE), CAST(cum_case_count AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(cum_death_count AS DOUBLE), CAST(cum_case_count AS DOUBLE)) >= 2 AND regr_sxx(CAST(cum_death_count AS DOUBLE), CAST(cum_case_count AS DOUBLE)) > 0 AND regr_syy(CAST(cum_death_count AS DOUBLE), CAST(cum_case_count AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(cum_death_count AS DOUBLE), CAST(cum_case_count AS DOUBLE)) / sqrt(regr_sxx(CAST(cum_death_count AS DOUBLE), CAST(cum_case_count AS DOUBLE)) * regr_syy(CAST(cum_death_count AS DOUBLE), CAST(cum_case_count AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'cum_death_count' AS x, 'cum_hosp_count' AS y, regr_count(CAST(cum_death_count AS DOUBLE), CAST(cum_hosp_count AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(cum_death_count AS DOUBLE), CAST(cum_hosp_count AS DOUBLE)) >= 2 AND regr_sxx(CAST(cum_death_count AS DOUBLE), CAST(cum_hosp_count AS DOUBLE)) > 0 AND regr_syy(CAST(cum_death_count AS DOUBLE), CAST(cum_hosp_count AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(cum_death_count AS DOUBLE), CAST(cum_hosp_count AS DOUBLE)) / sqrt(regr_sxx(CAST(cum_death_count AS DOUBLE), CAST(cum_hosp_count AS DOUBLE)) * regr_syy(CAST(cum_death_count AS DOUBLE), CAST(cum_hosp_count AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'cum_death_count' AS x, 'cum_death_count' AS y, regr_count(CAST(cum_death_count AS DOUBLE), CAST(cum_death_count AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(cum_death_count AS DOUBLE), CAST(cum_death_count AS DOUBLE)) >= 2 AND regr_sxx(CAST(cum_death_count AS DOUBLE), CAST(cum_death_count AS DOUBLE)) > 0 AND regr_syy(CAST(cum_death_count AS DOUBLE), CAST(cum_death_count AS DOUBLE)) > 0 THEN CAST(round_even(1.0, 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'cum_death_count' AS x, 'adults' AS y, regr_count(CAST(cum_death_count AS DOUBLE), CAST(adults AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(cum_death_count AS DOUBLE), CAST(adults AS DOUBLE)) >= 2 AND regr_sxx(CAST(cum_death_count AS DOUBLE), CAST(adults AS DOUBLE)) > 0 AND regr_syy(CAST(cum_death_count AS DOUBLE), CAST(adults AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(cum_death_count AS DOUBLE), CAST(adults AS DOUBLE)) / sqrt(regr_sxx(CAST(cum_death_count AS DOUBLE), CAST(adults AS DOUBLE)) * regr_syy(CAST(cum_death_count AS DOUBLE), CAST(adults AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'cum_death_count' AS x, 'children' AS y, regr_count(CAST(cum_death_count AS DOUBLE), CAST(children AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(cum_death_count AS DOUBLE), CAST(children AS DOUBLE)) >= 2 AND regr_sxx(CAST(cum_death_count AS DOUBLE), CAST(children AS DOUBLE)) > 0 AND regr_syy(CAST(cum_death_count AS DOUBLE), CAST(children AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(cum_death_count AS DOUBLE), CAST(children AS DOUBLE)) / sqrt(regr_sxx(CAST(cum_death_count AS DOUBLE), CAST(children AS DOUBLE)) * regr_syy(CAST(cum_death_count AS DOUBLE), CAST(children AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'adults' AS x, 'cum_case_count' AS y, regr_count(CAST(adults AS DOUBLE), CAST(cum_case_count AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(adults AS DOUBLE), CAST(cum_case_count AS DOUBLE)) >= 2 AND regr_sxx(CAST(adults AS DOUBLE), CAST(cum_case_count AS DOUBLE)) > 0 AND regr_syy(CAST(adults AS DOUBLE), CAST(cum_case_count AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(adults AS DOUBLE), CAST(cum_case_count AS DOUBLE)) / sqrt(regr_sxx(CAST(adults AS DOUBLE), CAST(cum_case_count AS DOUBLE)) * regr_syy(CAST(adults AS DOUBLE), CAST(cum_case_count AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'adults' AS x, 'cum_hosp_count' AS y, regr_count(CAST(adults AS DOUBLE), CAST(cum_hosp_count AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(adults AS DOUBLE), CAST(cum_hosp_count AS DOUBLE)) >= 2 AND regr_sxx(CAST(adults AS DOUBLE), CAST(cum_hosp_count AS DOUBLE)) > 0 AND regr_syy(CAST(adults AS DOUBLE), CAST(cum_hosp_count AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(adults AS DOUBLE), CAST(cum_hosp_count AS DOUBLE)) / sqrt(regr_sxx(CAST(adults AS DOUBLE), CAST(cum_hosp_count AS DOUBLE)) * regr_syy(CAST(adults AS DOUBLE), CAST(cum_hosp_count AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'adults' AS x, 'cum_death_count' AS y, regr_count(CAST(adults AS DOUBLE), CAST(cum_death_count AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(adults AS DOUBLE), CAST(cum_death_count AS DOUBLE)) >= 2 AND regr_sxx(CAST(adults AS DOUBLE), CAST(cum_death_count AS DOUBLE)) > 0 AND regr_syy(CAST(adults AS DOUBLE), CAST(cum_death_count AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(adults AS DOUBLE), CAST(cum_death_count AS DOUBLE)) / sqrt(regr_sxx(CAST(adults AS DOUBLE), CAST(cum_death_count AS DOUBLE)) * regr_syy(CAST(adults AS DOUBLE), CAST(cum_death_count AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'adults' AS x, 'adults' AS y, regr_count(CAST(adults AS DOUBLE), CAST(adults AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(adults AS DOUBLE), CAST(adults AS DOUBLE)) >= 2 AND regr_sxx(CAST(adults AS DOUBLE), CAST(adults AS DOUBLE)) > 0 AND regr_syy(CAST(adults AS DOUBLE), CAST(adults AS DOUBLE)) > 0 THEN CAST(round_even(1.0, 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'adults' AS x, 'children' AS y, regr_count(CAST(adults AS DOUBLE), CAST(children AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(adults AS DOUBLE), CAST(children AS DOUBLE)) >= 2 AND regr_sxx(CAST(adults AS DOUBLE), CAST(children AS DOUBLE)) > 0 AND regr_syy(CAST(adults AS DOUBLE), CAST(children AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(adults AS DOUBLE), CAST(children AS DOUBLE)) / sqrt(regr_sxx(CAST(adults AS DOUBLE), CAST(children AS DOUBLE)) * regr_syy(CAST(adults AS DOUBLE), CAST(children AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'children' AS x, 'cum_case_count' AS y, regr_count(CAST(children AS DOUBLE), CAST(cum_case_count AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(children AS DOUBLE), CAST(cum_case_count AS DOUBLE)) >= 2 AND regr_sxx(CAST(children AS DOUBLE), CAST(cum_case_count AS DOUBLE)) > 0 AND regr_syy(CAST(children AS DOUBLE), CAST(cum_case_count AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(children AS DOUBLE), CAST(cum_case_count AS DOUBLE)) / sqrt(regr_sxx(CAST(children AS DOUBLE), CAST(cum_case_count AS DOUBLE)) * regr_syy(CAST(children AS DOUBLE), CAST(cum_case_count AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'children' AS x, 'cum_hosp_count' AS y, regr_count(CAST(children AS DOUBLE), CAST(cum_hosp_count AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(children AS DOUBLE), CAST(cum_hosp_count AS DOUBLE)) >= 2 AND regr_sxx(CAST(children AS DOUBLE), CAST(cum_hosp_count AS DOUBLE)) > 0 AND regr_syy(CAST(children AS DOUBLE), CAST(cum_hosp_count AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(children AS DOUBLE), CAST(cum_hosp_count AS DOUBLE)) / sqrt(regr_sxx(CAST(children AS DOUBLE), CAST(cum_hosp_count AS DOUBLE)) * regr_syy(CAST(children AS DOUBLE), CAST(cum_hosp_count AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'children' AS x, 'cum_death_count' AS y, regr_count(CAST(children AS DOUBLE), CAST(cum_death_count AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(children AS DOUBLE), CAST(cum_death_count AS DOUBLE)) >= 2 AND regr_sxx(CAST(children AS DOUBLE), CAST(cum_death_count AS DOUBLE)) > 0 AND regr_syy(CAST(children AS DOUBLE), CAST(cum_death_count AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(children AS DOUBLE), CAST(cum_death_count AS DOUBLE)) / sqrt(regr_sxx(CAST(children AS DOUBLE), CAST(cum_death_count AS DOUBLE)) * regr_syy(CAST(children AS DOUBLE), CAST(cum_death_count AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'children' AS x, 'adults' AS y, regr_count(CAST(children AS DOUBLE), CAST(adults AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(children AS DOUBLE), CAST(adults AS DOUBLE)) >= 2 AND regr_sxx(CAST(children AS DOUBLE), CAST(adults AS DOUBLE)) > 0 AND regr_syy(CAST(children AS DOUBLE), CAST(adults AS DOUBLE)) > 0 THEN CAST(round_even(greatest(-1.0, least(1.0, regr_sxy(CAST(children AS DOUBLE), CAST(adults AS DOUBLE)) / sqrt(regr_sxx(CAST(children AS DOUBLE), CAST(adults AS DOUBLE)) * regr_syy(CAST(children AS DOUBLE), CAST(adults AS DOUBLE))))), 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
UNION ALL
SELECT jurisdiction, 'children' AS x, 'children' AS y, regr_count(CAST(children AS DOUBLE), CAST(children AS DOUBLE)) AS n,
    CASE WHEN regr_count(CAST(children AS DOUBLE), CAST(children AS DOUBLE)) >= 2 AND regr_sxx(CAST(children AS DOUBLE), CAST(children AS DOUBLE)) > 0 AND regr_syy(CAST(children AS DOUBLE), CAST(children AS DOUBLE)) > 0 THEN CAST(round_even(1.0, 2) AS DOUBLE) END AS corr
  FROM rows GROUP BY 1
