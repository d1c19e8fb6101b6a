-- Expected rows of incident_stream_dedup, over the raw extracts registered as views.
SELECT DISTINCT INCIDENT_KEY, CASE WHEN regexp_full_match(OCCUR_DATE, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(OCCUR_DATE, '%m/%d/%Y') AS DATE) END AS occur_date, OCCUR_TIME, jurisdiction, BORO,
  CAST(PRECINCT AS INTEGER) AS PRECINCT, STATISTICAL_MURDER_FLAG, VIC_AGE_GROUP, VIC_SEX,
  CAST(X_COORD_CD AS BIGINT) AS X_COORD_CD, CAST(Y_COORD_CD AS BIGINT) AS Y_COORD_CD
FROM shootings
