-- Expected rows of extract_ingest, over the raw extracts registered as views.
SELECT 'epidemic_daily' AS "table", (SELECT count(*) FROM epidemic_daily) AS rows, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'epidemic_daily') AS columns, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'epidemic_daily' AND replace(replace(trim(column_name), ' ', '_'), '-', '_') <> column_name) AS renamed
UNION ALL
SELECT 'shelter_daily' AS "table", (SELECT count(*) FROM shelter_daily) AS rows, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'shelter_daily') AS columns, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'shelter_daily' AND replace(replace(trim(column_name), ' ', '_'), '-', '_') <> column_name) AS renamed
UNION ALL
SELECT 'shelter_by_area' AS "table", (SELECT count(*) FROM shelter_by_area) AS rows, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'shelter_by_area') AS columns, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'shelter_by_area' AND replace(replace(trim(column_name), ' ', '_'), '-', '_') <> column_name) AS renamed
UNION ALL
SELECT 'employment_monthly' AS "table", (SELECT count(*) FROM employment_monthly) AS rows, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'employment_monthly') AS columns, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'employment_monthly' AND replace(replace(trim(column_name), ' ', '_'), '-', '_') <> column_name) AS renamed
UNION ALL
SELECT 'child_plan_enrollment' AS "table", (SELECT count(*) FROM child_plan_enrollment) AS rows, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'child_plan_enrollment') AS columns, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'child_plan_enrollment' AND replace(replace(trim(column_name), ' ', '_'), '-', '_') <> column_name) AS renamed
UNION ALL
SELECT 'medicaid_enrollment' AS "table", (SELECT count(*) FROM medicaid_enrollment) AS rows, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'medicaid_enrollment') AS columns, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'medicaid_enrollment' AND replace(replace(trim(column_name), ' ', '_'), '-', '_') <> column_name) AS renamed
UNION ALL
SELECT 'bed_census' AS "table", (SELECT count(*) FROM bed_census) AS rows, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'bed_census') AS columns, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'bed_census' AND replace(replace(trim(column_name), ' ', '_'), '-', '_') <> column_name) AS renamed
UNION ALL
SELECT 'shootings' AS "table", (SELECT count(*) FROM shootings) AS rows, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'shootings') AS columns, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'shootings' AND replace(replace(trim(column_name), ' ', '_'), '-', '_') <> column_name) AS renamed
UNION ALL
SELECT 'arrests' AS "table", (SELECT count(*) FROM arrests) AS rows, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'arrests') AS columns, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'arrests' AND replace(replace(trim(column_name), ' ', '_'), '-', '_') <> column_name) AS renamed
UNION ALL
SELECT 'anxiety_survey' AS "table", (SELECT count(*) FROM anxiety_survey) AS rows, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'anxiety_survey') AS columns, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'anxiety_survey' AND replace(replace(trim(column_name), ' ', '_'), '-', '_') <> column_name) AS renamed
