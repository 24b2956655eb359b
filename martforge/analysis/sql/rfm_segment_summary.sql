-- uses: rfm_segments
SELECT segment, count(*) AS customer_count, 100 * count(*) / sum(count(*)) OVER () AS customer_pct,
    sum(monetary) AS total_revenue, 100 * sum(monetary) / nullif(sum(sum(monetary)) OVER (), 0) AS revenue_pct,
    avg(recency_days) AS avg_recency_days, avg(frequency) AS avg_frequency, avg(monetary) AS avg_monetary
FROM rfm_segments
GROUP BY segment
