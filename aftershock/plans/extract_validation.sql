-- Expected rows of extract_validation, over the raw extracts registered as views.
SELECT * FROM (
SELECT 'epidemic_daily' AS "table", 'unparsed_date' AS issue, count(*) AS rows FROM epidemic_daily WHERE CASE WHEN regexp_full_match(DATE_OF_INTEREST, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(DATE_OF_INTEREST, '%m/%d/%Y') AS DATE) END IS NULL
UNION ALL
SELECT 'epidemic_daily' AS "table", 'exact_repeat' AS issue, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS rows FROM (SELECT *, count(*) AS n FROM epidemic_daily GROUP BY ALL) g WHERE n > 1
UNION ALL
SELECT 'shelter_daily' AS "table", 'unparsed_date' AS issue, count(*) AS rows FROM shelter_daily WHERE CASE WHEN regexp_full_match(Date_of_Census, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(Date_of_Census, '%m/%d/%Y') AS DATE) END IS NULL
UNION ALL
SELECT 'shelter_daily' AS "table", 'exact_repeat' AS issue, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS rows FROM (SELECT *, count(*) AS n FROM shelter_daily GROUP BY ALL) g WHERE n > 1
UNION ALL
SELECT 'shelter_by_area' AS "table", 'unparsed_date' AS issue, count(*) AS rows FROM shelter_by_area WHERE CASE WHEN regexp_full_match(Report_Date, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(Report_Date, '%m/%d/%Y') AS DATE) END IS NULL
UNION ALL
SELECT 'shelter_by_area' AS "table", 'exact_repeat' AS issue, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS rows FROM (SELECT *, count(*) AS n FROM shelter_by_area GROUP BY ALL) g WHERE n > 1
UNION ALL
SELECT 'employment_monthly' AS "table", 'bad_month' AS issue, count(*) AS rows FROM employment_monthly WHERE REFERENCE_MONTH IS NULL OR REFERENCE_MONTH NOT BETWEEN 1 AND 12
UNION ALL
SELECT 'employment_monthly' AS "table", 'exact_repeat' AS issue, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS rows FROM (SELECT *, count(*) AS n FROM employment_monthly GROUP BY ALL) g WHERE n > 1
UNION ALL
SELECT 'child_plan_enrollment' AS "table", 'unparsed_date' AS issue, count(*) AS rows FROM child_plan_enrollment WHERE CASE WHEN regexp_full_match(Enrollment_Date, '\d{4}/\d{1,2}/\d{1,2}') THEN CAST(try_strptime(Enrollment_Date, '%Y/%m/%d') AS DATE) END IS NULL
UNION ALL
SELECT 'child_plan_enrollment' AS "table", 'exact_repeat' AS issue, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS rows FROM (SELECT *, count(*) AS n FROM child_plan_enrollment GROUP BY ALL) g WHERE n > 1
UNION ALL
SELECT 'medicaid_enrollment' AS "table", 'unparsed_date' AS issue, count(*) AS rows FROM medicaid_enrollment WHERE CASE WHEN regexp_full_match(month, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(month, '%m/%d/%Y') AS DATE) END IS NULL
UNION ALL
SELECT 'medicaid_enrollment' AS "table", 'exact_repeat' AS issue, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS rows FROM (SELECT *, count(*) AS n FROM medicaid_enrollment GROUP BY ALL) g WHERE n > 1
UNION ALL
SELECT 'bed_census' AS "table", 'unparsed_date' AS issue, count(*) AS rows FROM bed_census WHERE CASE WHEN regexp_full_match(CENSUS_DATE, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(CENSUS_DATE, '%m/%d/%Y') AS DATE) END IS NULL
UNION ALL
SELECT 'bed_census' AS "table", 'exact_repeat' AS issue, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS rows FROM (SELECT *, count(*) AS n FROM bed_census GROUP BY ALL) g WHERE n > 1
UNION ALL
SELECT 'shootings' AS "table", 'unparsed_date' AS issue, count(*) AS rows FROM shootings WHERE CASE WHEN regexp_full_match(OCCUR_DATE, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(OCCUR_DATE, '%m/%d/%Y') AS DATE) END IS NULL
UNION ALL
SELECT 'shootings' AS "table", 'exact_repeat' AS issue, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS rows FROM (SELECT *, count(*) AS n FROM shootings GROUP BY ALL) g WHERE n > 1
UNION ALL
SELECT 'arrests' AS "table", 'unparsed_date' AS issue, count(*) AS rows FROM arrests WHERE CASE WHEN regexp_full_match(ARREST_DATE, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(ARREST_DATE, '%m/%d/%Y') AS DATE) END IS NULL
UNION ALL
SELECT 'arrests' AS "table", 'exact_repeat' AS issue, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS rows FROM (SELECT *, count(*) AS n FROM arrests GROUP BY ALL) g WHERE n > 1
UNION ALL
SELECT 'anxiety_survey' AS "table", 'unparsed_date' AS issue, count(*) AS rows FROM anxiety_survey WHERE CASE WHEN regexp_full_match(DATE, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(DATE, '%m/%d/%Y') AS DATE) END IS NULL
UNION ALL
SELECT 'anxiety_survey' AS "table", 'exact_repeat' AS issue, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS rows FROM (SELECT *, count(*) AS n FROM anxiety_survey GROUP BY ALL) g WHERE n > 1
) v WHERE rows > 0
