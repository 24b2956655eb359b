-- uses: monthly_revenue
SELECT * FROM monthly_revenue
