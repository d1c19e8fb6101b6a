-- Expected rows of clean_counts, over the raw extracts registered as views.
SELECT DISTINCT jurisdiction, month, TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(Total_HRA_Enrolled_Medical_Assistance_Individuals AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS total,
  TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(Medical_Assistance_Only AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS ma_only, TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(SSI_Recipients AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS ssi
FROM medicaid_enrollment
