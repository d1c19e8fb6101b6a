-- Expected rows of fill_report, over the raw extracts registered as views.
WITH census AS (
  SELECT DISTINCT jurisdiction, CASE WHEN regexp_full_match(Date_of_Census, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(Date_of_Census, '%m/%d/%Y') AS DATE) END AS date,
    TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(Total_Adults_in_Shelter AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS adults,
    TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(Total_Children_in_Shelter AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS children,
    TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(Total_Individuals_in_Shelter AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS total
  FROM shelter_daily WHERE CASE WHEN regexp_full_match(Date_of_Census, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(Date_of_Census, '%m/%d/%Y') AS DATE) END IS NOT NULL
),
cal AS (
  SELECT s.jurisdiction, s.date, c.adults, c.children, c.total, c.jurisdiction IS NOT NULL AS present
  FROM (SELECT k.*, CAST(g.g AS DATE) AS date FROM (SELECT DISTINCT jurisdiction FROM shelter_daily) k CROSS JOIN generate_series(DATE '2013-08-21', DATE '2020-11-23', INTERVAL 1 DAY) g(g)) s
  LEFT JOIN census c ON c.jurisdiction = s.jurisdiction AND c.date = s.date
),
filled AS (
  SELECT *, coalesce(CAST(adults AS DOUBLE), avg(adults) OVER w8) AS adults_cvd, coalesce(CAST(children AS DOUBLE), avg(children) OVER w8) AS children_cvd, coalesce(CAST(total AS DOUBLE), avg(total) OVER w8) AS total_cvd
  FROM cal WINDOW w8 AS (PARTITION BY jurisdiction ORDER BY date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
),
base AS (
  SELECT jurisdiction, month(date) AS m, day(date) AS d, avg(adults) AS adults_avg, avg(children) AS children_avg, avg(total) AS total_avg
  FROM census WHERE date BETWEEN DATE '2014-01-01' AND DATE '2019-12-31' GROUP BY 1, 2, 3
)
SELECT jurisdiction, 'adults' AS measure, count(*) FILTER (WHERE adults IS NOT NULL) AS observed, count(*) FILTER (WHERE adults IS NULL AND adults_cvd IS NOT NULL) AS filled, count(*) FILTER (WHERE adults_cvd IS NULL) AS missing FROM filled WHERE date BETWEEN DATE '2020-02-01' AND DATE '2020-11-22' GROUP BY 1
UNION ALL
SELECT jurisdiction, 'children' AS measure, count(*) FILTER (WHERE children IS NOT NULL) AS observed, count(*) FILTER (WHERE children IS NULL AND children_cvd IS NOT NULL) AS filled, count(*) FILTER (WHERE children_cvd IS NULL) AS missing FROM filled WHERE date BETWEEN DATE '2020-02-01' AND DATE '2020-11-22' GROUP BY 1
UNION ALL
SELECT jurisdiction, 'total' AS measure, count(*) FILTER (WHERE total IS NOT NULL) AS observed, count(*) FILTER (WHERE total IS NULL AND total_cvd IS NOT NULL) AS filled, count(*) FILTER (WHERE total_cvd IS NULL) AS missing FROM filled WHERE date BETWEEN DATE '2020-02-01' AND DATE '2020-11-22' GROUP BY 1
