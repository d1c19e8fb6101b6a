-- Expected rows of calendar_spine, over the raw extracts registered as views.
SELECT k.*, CAST(g.g AS DATE) AS date FROM (SELECT DISTINCT jurisdiction FROM shelter_daily) k CROSS JOIN generate_series(DATE '2013-08-21', DATE '2020-11-23', INTERVAL 1 DAY) g(g)
