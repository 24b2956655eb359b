-- uses: sales
WITH people AS (
    SELECT customer_unique_id, ((SELECT max(full_date) FROM sales) - max(full_date) + 1)::INT AS recency_days,
        count(DISTINCT order_id) AS frequency, sum(total_item_value)::DOUBLE AS monetary
    FROM sales
    WHERE customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
), sorted AS (
    SELECT list(recency_days ORDER BY recency_days) AS r, list(frequency ORDER BY frequency) AS f,
        list(monetary ORDER BY monetary) AS m, count(*) AS n
    FROM people
), cuts AS (
    SELECT r[place] AS r, f[place] AS f, m[place] AS m
    FROM (SELECT *, unnest([1, 2, 3, 4]) * (n - 1) // 5 + 1 AS place FROM sorted)
), scored AS (
    SELECT *, (SELECT 5 - count(*) FROM cuts WHERE r < recency_days)::INT AS r_score,
        (SELECT 1 + count(*) FROM cuts WHERE f < frequency)::INT AS f_score,
        (SELECT 1 + count(*) FROM cuts WHERE m < monetary)::INT AS m_score
    FROM people
)
SELECT *, CASE WHEN r_score + f_score + m_score >= 13 THEN 'Champions'
    WHEN r_score + f_score + m_score >= 10 THEN 'Loyal Customers'
    WHEN r_score + f_score + m_score >= 7 THEN 'Potential Customers'
    WHEN r_score + f_score + m_score >= 5 THEN 'At Risk Customers'
    ELSE 'Lost Customers' END AS segment
FROM scored
