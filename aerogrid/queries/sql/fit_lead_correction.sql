WITH pairs AS (
    SELECT constituent_type, forecast_time // 24 AS lead_day, ln(greatest(value, 1)) AS x,
           ln(greatest(truth, 1)) AS y, valid_utc < TIMESTAMP '2026-03-25' AS trains
    FROM verified
),
lines AS (
    SELECT constituent_type, lead_day, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM pairs WHERE trains GROUP BY ALL HAVING count(DISTINCT x) >= 2
)
SELECT constituent_type, lead_day, count(*) FILTER (trains) AS train_count,
       count(*) FILTER (NOT trains) AS test_count, intercept, slope,
       sqrt(avg(pow(x - y, 2)) FILTER (NOT trains)) AS rmse_before,
       sqrt(avg(pow(intercept + slope * x - y, 2)) FILTER (NOT trains)) AS rmse_after
FROM pairs JOIN lines USING (constituent_type, lead_day) GROUP BY ALL
