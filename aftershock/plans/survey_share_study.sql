-- Expected rows of survey_share_study, over the raw extracts registered as views.
WITH cells AS (
  SELECT jurisdiction, Week AS week, split_part(name, ':', 1) AS split, split_part(name, ':', 2) AS "group",
         TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(tot AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS people, TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(CAST(yes AS VARCHAR), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS yes
  FROM (SELECT DISTINCT * FROM household_survey WHERE Week IS NOT NULL) UNPIVOT INCLUDE NULLS ((tot, yes) FOR name IN (
    (age_18_24_tot, age_18_24_yes) AS 'age:age_18_24',
    (age_25_39_tot, age_25_39_yes) AS 'age:age_25_39',
    (age_40_54_tot, age_40_54_yes) AS 'age:age_40_54',
    (age_55_64_tot, age_55_64_yes) AS 'age:age_55_64',
    (age_65_above_tot, age_65_above_yes) AS 'age:age_65_above',
    (hispanic_latino_tot, hispanic_latino_yes) AS 'origin:hispanic_latino',
    (white_tot, white_yes) AS 'origin:white',
    (black_tot, black_yes) AS 'origin:black',
    (asian_tot, asian_yes) AS 'origin:asian',
    (other_tot, other_yes) AS 'origin:other',
    (male_tot, male_yes) AS 'sex:male',
    (female_tot, female_yes) AS 'sex:female'))
),
shares AS (
  SELECT *, yes / nullif(people, 0) AS share,
         sum(yes) FILTER (people IS NOT NULL AND yes IS NOT NULL) OVER w
           / nullif(sum(people) FILTER (people IS NOT NULL AND yes IS NOT NULL) OVER w, 0) AS split_share
  FROM cells WINDOW w AS (PARTITION BY jurisdiction, week, split)
)
SELECT jurisdiction, week, split, "group", people, yes, share, split_share, share - split_share AS gap FROM shares
