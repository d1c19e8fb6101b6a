-- Expected rows of distinct_union_extracts, over the raw extracts registered as views.
SELECT INCIDENT_KEY, OCCUR_DATE FROM shootings WHERE extract = 'historic'
UNION
SELECT INCIDENT_KEY, OCCUR_DATE FROM shootings WHERE extract = 'year_to_date'
