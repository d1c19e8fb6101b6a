-- Expected rows of excess_batch_run, over the raw extracts registered as views.
WITH area_rows AS (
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
)
SELECT 'shelter_excess_daily' AS report,
  CAST((SELECT count(DISTINCT jurisdiction) FROM shelter_daily) * (DATE '2020-11-22' - DATE '2020-02-01' + 1) AS BIGINT) AS rows
UNION ALL
SELECT 'shelter_excess_by_area' AS report,
  CAST((SELECT count(*) FROM (SELECT DISTINCT jurisdiction, district FROM pops) k) * 9 AS BIGINT) AS rows
UNION ALL
SELECT 'employment_excess' AS report, CAST((SELECT count(DISTINCT jurisdiction) FROM employment_monthly) * 12 * 9 AS BIGINT) AS rows
