-- Expected rows of clean_labels, over the raw extracts registered as views.
SELECT INDUSTRY AS raw, replace(replace(INDUSTRY, ' ', '_'), ',', '') AS label, count(*) AS rows FROM employment_monthly GROUP BY 1, 2
