SELECT constituent_type, forecast_time, count(*) AS pair_count, avg(value - truth) AS bias,
       avg(abs(value - truth)) AS mae, sqrt(avg(pow(value - truth, 2))) AS rmse,
       count(*) FILTER (value > medium AND truth > medium) AS hits,
       count(*) FILTER (value <= medium AND truth > medium) AS misses,
       count(*) FILTER (value > medium AND truth <= medium) AS false_alarms
FROM verified JOIN species USING (constituent_type) GROUP BY ALL
