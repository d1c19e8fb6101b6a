-- Expected rows of null_sentinels, over the raw extracts registered as views.
SELECT DISTINCT jurisdiction, Date_of_Census, nullif(Total_Adults_in_Shelter, 'null') AS adults,
  nullif(Total_Children_in_Shelter, 'null') AS children, nullif(Total_Individuals_in_Shelter, 'null') AS total
FROM shelter_daily
