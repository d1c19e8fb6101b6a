-- Expected rows of normalize_headers, over the raw extracts registered as views.
SELECT table_name AS "table", CAST(ordinal_position AS INTEGER) AS position, column_name AS source,
  replace(replace(trim(column_name), ' ', '_'), '-', '_') AS name
FROM information_schema.columns WHERE table_name IN ('epidemic_daily', 'bed_census', 'medicaid_enrollment', 'child_plan_enrollment', 'anxiety_survey')
