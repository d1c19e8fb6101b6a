-- Expected rows of epidemic_reporting_triangle, over the raw extracts registered as views.
WITH feed AS (
  SELECT jurisdiction, CASE WHEN regexp_full_match(DATE_OF_INTEREST, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(DATE_OF_INTEREST, '%m/%d/%Y') AS DATE) END AS day, published_at,
         TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(CASE_COUNT AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS cases,
         TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(HOSPITALIZED_COUNT AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS hospitalizations,
         TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(DEATH_COUNT AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS deaths
  FROM epidemic_daily
),
dated AS (SELECT DISTINCT * FROM feed WHERE day IS NOT NULL),
month_ends AS (
  SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(published_at)), max(published_at), INTERVAL 1 MONTH)) AS DATE)) AS as_of
  FROM dated
),
known AS (
  SELECT jurisdiction, day, as_of, cases, hospitalizations, deaths
  FROM dated JOIN month_ends ON CAST(published_at AS DATE) <= as_of
  QUALIFY row_number() OVER (PARTITION BY jurisdiction, day, as_of ORDER BY published_at DESC) = 1
)
SELECT jurisdiction, CAST(date_trunc('month', day) AS DATE) AS month, as_of, count(*) AS days,
       sum(coalesce(cases, 0)) AS cases, sum(coalesce(hospitalizations, 0)) AS hospitalizations, sum(coalesce(deaths, 0)) AS deaths
FROM known GROUP BY 1, 2, 3
