-- Expected rows of row_total, over the raw extracts registered as views.
WITH census AS (
  SELECT DISTINCT jurisdiction, CASE WHEN regexp_full_match(Date_of_Census, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(Date_of_Census, '%m/%d/%Y') AS DATE) END AS date,
    TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(Total_Adults_in_Shelter AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS adults,
    TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(Total_Children_in_Shelter AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS children,
    TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(Total_Individuals_in_Shelter AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS total
  FROM shelter_daily WHERE CASE WHEN regexp_full_match(Date_of_Census, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(Date_of_Census, '%m/%d/%Y') AS DATE) END IS NOT NULL
)
SELECT jurisdiction, date, adults, children, adults + children AS people FROM census
