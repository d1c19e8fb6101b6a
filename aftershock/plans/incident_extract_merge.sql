-- Expected rows of incident_extract_merge, over the raw extracts registered as views.
SELECT ARREST_KEY, CASE WHEN regexp_full_match(ARREST_DATE, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(ARREST_DATE, '%m/%d/%Y') AS DATE) END AS arrest_date, jurisdiction, ARREST_BORO,
  CAST(ARREST_PRECINCT AS INTEGER) AS ARREST_PRECINCT, OFNS_DESC, LAW_CAT_CD, AGE_GROUP, PERP_SEX,
  CAST(X_COORD_CD AS BIGINT) AS X_COORD_CD, CAST(Y_COORD_CD AS BIGINT) AS Y_COORD_CD
FROM arrests
QUALIFY row_number() OVER (PARTITION BY ARREST_KEY ORDER BY CASE WHEN extract = 'year_to_date' THEN 0 ELSE 1 END) = 1
