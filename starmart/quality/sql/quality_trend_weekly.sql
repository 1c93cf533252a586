WITH weeks AS (
    SELECT date_trunc('week', date_value)::DATE AS week_start, count(*) AS products,
           avg(completeness_score) AS avg_completeness, count(*) FILTER (is_anomalous) AS anomalous_products
    FROM ${silver}
    WHERE date_value IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(anomalous_products) OVER four_weeks / sum(products) OVER four_weeks AS anomaly_rate_4w,
       (sum(products) OVER (ORDER BY week_start))::BIGINT AS running_products
FROM weeks
WINDOW four_weeks AS (ORDER BY week_start RANGE INTERVAL 21 DAYS PRECEDING)
