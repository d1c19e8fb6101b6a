-- Expected rows of fill_zero_counts, over the raw extracts registered as views.
SELECT DISTINCT jurisdiction, Report_Date, Borough, CAST(Community_District AS INTEGER) AS Community_District,
  coalesce(CAST(Adult_Family_Commercial_Hotel AS BIGINT), 0) AS Adult_Family_Commercial_Hotel, coalesce(CAST(Adult_Family_Shelter AS BIGINT), 0) AS Adult_Family_Shelter, coalesce(CAST(Adult_Shelter AS BIGINT), 0) AS Adult_Shelter, coalesce(CAST(Adult_Shelter_Commercial_Hotel AS BIGINT), 0) AS Adult_Shelter_Commercial_Hotel, coalesce(CAST(Family_Cluster AS BIGINT), 0) AS Family_Cluster, coalesce(CAST(Family_with_Children_Commercial_Hotel AS BIGINT), 0) AS Family_with_Children_Commercial_Hotel, coalesce(CAST(Family_with_Children_Shelter AS BIGINT), 0) AS Family_with_Children_Shelter,
  coalesce(CAST(Adult_Family_Commercial_Hotel AS BIGINT), 0) + coalesce(CAST(Adult_Family_Shelter AS BIGINT), 0) + coalesce(CAST(Adult_Shelter AS BIGINT), 0) + coalesce(CAST(Adult_Shelter_Commercial_Hotel AS BIGINT), 0) + coalesce(CAST(Family_Cluster AS BIGINT), 0) + coalesce(CAST(Family_with_Children_Commercial_Hotel AS BIGINT), 0) + coalesce(CAST(Family_with_Children_Shelter AS BIGINT), 0) AS population
FROM shelter_by_area
