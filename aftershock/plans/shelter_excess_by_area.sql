-- Expected rows of shelter_excess_by_area, over the raw extracts registered as views.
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
area_rows AS (
  SELECT jurisdiction, CASE upper(regexp_replace(Borough, '^\s+|\s+$', '', 'g')) WHEN 'NORTHBANK' THEN 'Northbank' WHEN 'EASTFIELD' THEN 'Eastfield' WHEN 'OLD HARBOR' THEN 'Old Harbor' WHEN 'WESTMOOR' THEN 'Westmoor' WHEN 'SOUTH ISLE' THEN 'South Isle' END AS district, CASE WHEN regexp_full_match(Report_Date, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(Report_Date, '%m/%d/%Y') AS DATE) END AS date,
    coalesce(CAST(Adult_Family_Commercial_Hotel AS BIGINT), 0) + coalesce(CAST(Adult_Family_Shelter AS BIGINT), 0) + coalesce(CAST(Adult_Shelter AS BIGINT), 0) + coalesce(CAST(Adult_Shelter_Commercial_Hotel AS BIGINT), 0) + coalesce(CAST(Family_Cluster AS BIGINT), 0) + coalesce(CAST(Family_with_Children_Commercial_Hotel AS BIGINT), 0) + coalesce(CAST(Family_with_Children_Shelter AS BIGINT), 0) AS pop
  FROM shelter_by_area
),
pops AS (
  SELECT jurisdiction, district, date, CAST(sum(pop) AS BIGINT) AS population
  FROM area_rows WHERE district IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2, 3
),
area_cal AS (
  SELECT s.jurisdiction, s.district, s.date, p.population
  FROM (SELECT k.*, CAST(g.g AS DATE) AS date FROM (SELECT DISTINCT jurisdiction, district FROM pops) k CROSS JOIN generate_series(DATE '2018-01-01', DATE '2020-11-23', INTERVAL 1 DAY) g(g)) s
  LEFT JOIN pops p ON p.jurisdiction = s.jurisdiction AND p.district = s.district AND p.date = s.date
),
epi_long AS (
  SELECT jurisdiction, 'Northbank' AS district, date, nk_case_count AS c, nk_hospitalized_count AS h, nk_death_count AS d FROM clean
  UNION ALL
  SELECT jurisdiction, 'Eastfield' AS district, date, ef_case_count AS c, ef_hospitalized_count AS h, ef_death_count AS d FROM clean
  UNION ALL
  SELECT jurisdiction, 'Old Harbor' AS district, date, oh_case_count AS c, oh_hospitalized_count AS h, oh_death_count AS d FROM clean
  UNION ALL
  SELECT jurisdiction, 'Westmoor' AS district, date, wm_case_count AS c, wm_hospitalized_count AS h, wm_death_count AS d FROM clean
  UNION ALL
  SELECT jurisdiction, 'South Isle' AS district, date, sl_case_count AS c, sl_hospitalized_count AS h, sl_death_count AS d FROM clean
),
series AS (
  SELECT a.jurisdiction, a.district, a.date, a.population,
    coalesce(e.c, 0) AS case_count, coalesce(e.h, 0) AS hosp_count, coalesce(e.d, 0) AS death_count
  FROM area_cal a LEFT JOIN epi_long e ON e.jurisdiction = a.jurisdiction AND e.district = a.district AND e.date = a.date
),
scored AS (
  SELECT *, CAST(sum(case_count) OVER wu AS BIGINT) AS cum_case_count, CAST(sum(hosp_count) OVER wu AS BIGINT) AS cum_hosp_count,
    CAST(sum(death_count) OVER wu AS BIGINT) AS cum_death_count,
    coalesce(CAST(population AS DOUBLE), avg(population) OVER we) AS value
  FROM series
  WINDOW wu AS (PARTITION BY jurisdiction, district ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         we AS (PARTITION BY jurisdiction, district ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
base AS (
  SELECT jurisdiction, district, month(date) AS m, day(date) AS d, avg(population) AS baseline
  FROM pops WHERE date BETWEEN DATE '2018-01-01' AND DATE '2019-12-31' GROUP BY 1, 2, 3, 4
)
SELECT s.jurisdiction, s.district, s.date, s.case_count, s.cum_case_count, s.hosp_count, s.cum_hosp_count, s.death_count,
  s.cum_death_count, b.baseline, s.value, CASE WHEN b.baseline <> 0 THEN (s.value - b.baseline) / b.baseline END AS pscore
FROM scored s LEFT JOIN base b ON b.jurisdiction = s.jurisdiction AND b.district = s.district AND b.m = month(s.date) AND b.d = day(s.date)
WHERE s.date = last_day(s.date) AND s.date BETWEEN DATE '2020-02-29' AND DATE '2020-10-31'
