-- uses: daily_revenue
SELECT * FROM daily_revenue WHERE item_count > 0
