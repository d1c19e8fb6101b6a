-- Expected rows of pivot_sum, over the raw extracts registered as views.
WITH r AS (
  SELECT jurisdiction, CASE WHEN regexp_full_match(Report_Date, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(Report_Date, '%m/%d/%Y') AS DATE) END AS date, CASE upper(regexp_replace(Borough, '^\s+|\s+$', '', 'g')) WHEN 'NORTHBANK' THEN 'Northbank' WHEN 'EASTFIELD' THEN 'Eastfield' WHEN 'OLD HARBOR' THEN 'Old Harbor' WHEN 'WESTMOOR' THEN 'Westmoor' WHEN 'SOUTH ISLE' THEN 'South Isle' END AS district,
    coalesce(CAST(Adult_Shelter AS BIGINT), 0) AS Adult_Shelter, coalesce(CAST(Family_Cluster AS BIGINT), 0) AS Family_Cluster, coalesce(CAST(Family_with_Children_Shelter AS BIGINT), 0) AS Family_with_Children_Shelter
  FROM shelter_by_area
)
SELECT jurisdiction, date,
  CAST(sum(Adult_Shelter) FILTER (WHERE district = 'Northbank') AS BIGINT) AS Northbank_Adult_Shelter,
  CAST(sum(Family_Cluster) FILTER (WHERE district = 'Northbank') AS BIGINT) AS Northbank_Family_Cluster,
  CAST(sum(Family_with_Children_Shelter) FILTER (WHERE district = 'Northbank') AS BIGINT) AS Northbank_Family_with_Children_Shelter,
  CAST(sum(Adult_Shelter) FILTER (WHERE district = 'Eastfield') AS BIGINT) AS Eastfield_Adult_Shelter,
  CAST(sum(Family_Cluster) FILTER (WHERE district = 'Eastfield') AS BIGINT) AS Eastfield_Family_Cluster,
  CAST(sum(Family_with_Children_Shelter) FILTER (WHERE district = 'Eastfield') AS BIGINT) AS Eastfield_Family_with_Children_Shelter,
  CAST(sum(Adult_Shelter) FILTER (WHERE district = 'Old Harbor') AS BIGINT) AS Old_Harbor_Adult_Shelter,
  CAST(sum(Family_Cluster) FILTER (WHERE district = 'Old Harbor') AS BIGINT) AS Old_Harbor_Family_Cluster,
  CAST(sum(Family_with_Children_Shelter) FILTER (WHERE district = 'Old Harbor') AS BIGINT) AS Old_Harbor_Family_with_Children_Shelter,
  CAST(sum(Adult_Shelter) FILTER (WHERE district = 'Westmoor') AS BIGINT) AS Westmoor_Adult_Shelter,
  CAST(sum(Family_Cluster) FILTER (WHERE district = 'Westmoor') AS BIGINT) AS Westmoor_Family_Cluster,
  CAST(sum(Family_with_Children_Shelter) FILTER (WHERE district = 'Westmoor') AS BIGINT) AS Westmoor_Family_with_Children_Shelter,
  CAST(sum(Adult_Shelter) FILTER (WHERE district = 'South Isle') AS BIGINT) AS South_Isle_Adult_Shelter,
  CAST(sum(Family_Cluster) FILTER (WHERE district = 'South Isle') AS BIGINT) AS South_Isle_Family_Cluster,
  CAST(sum(Family_with_Children_Shelter) FILTER (WHERE district = 'South Isle') AS BIGINT) AS South_Isle_Family_with_Children_Shelter
FROM r WHERE district IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
