-- Expected rows of bed_facility_gaps, over the raw extracts registered as views.
WITH reports AS (
  SELECT DISTINCT jurisdiction, Facility_ID AS facility_id, CAST(date_trunc('week', day) AS DATE) + 4 AS week
  FROM (SELECT *, CASE WHEN regexp_full_match(CENSUS_DATE, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(CENSUS_DATE, '%m/%d/%Y') AS DATE) END AS day FROM bed_census) WHERE day IS NOT NULL
),
weeks AS (
  SELECT jurisdiction, facility_id, CAST(unnest(generate_series(min(week), (SELECT max(week) FROM reports), INTERVAL 7 DAY)) AS DATE) AS week
  FROM reports GROUP BY 1, 2
)
SELECT w.jurisdiction, w.facility_id, CAST(date_trunc('month', w.week) AS DATE) AS month,
       count(*) AS expected, count(r.week) AS reported, count(*) - count(r.week) AS missing
FROM weeks w LEFT JOIN reports r ON r.jurisdiction = w.jurisdiction AND r.facility_id = w.facility_id AND r.week = w.week
GROUP BY 1, 2, 3
