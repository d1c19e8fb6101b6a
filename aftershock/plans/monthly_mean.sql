-- Expected rows of monthly_mean, over the raw extracts registered as views.
WITH bed_months AS (
  SELECT jurisdiction, month, CAST(avg(nursing) AS DOUBLE) AS nursing_mean, CAST(avg(pediatric) AS DOUBLE) AS pediatric_mean, CAST(avg(ventilator) AS DOUBLE) AS ventilator_mean, CAST(avg(tbi) AS DOUBLE) AS tbi_mean, CAST(avg(adult_day) AS DOUBLE) AS adult_day_mean
  FROM (SELECT jurisdiction, CAST(date_trunc('month', CASE WHEN regexp_full_match(CENSUS_DATE, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(CENSUS_DATE, '%m/%d/%Y') AS DATE) END) AS DATE) AS month, TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(Nursing_Home_Beds_Available AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS nursing, TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(Pediatric_Beds_Available AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS pediatric, TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(Ventilator_Beds_Available AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS ventilator, TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(Traumatic_Brain_Injury_Beds_Available AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS tbi, TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(Adult_Day_Health_Care_Slots_Available AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS adult_day FROM bed_census) b
  WHERE month IS NOT NULL GROUP BY 1, 2
)
SELECT jurisdiction, month, nursing_mean, pediatric_mean, ventilator_mean, tbi_mean, adult_day_mean FROM bed_months
