-- Expected rows of align_to_calendar, over the raw extracts registered as views.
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
)
SELECT jurisdiction, date, adults, children, total, present FROM cal
