-- uses: bi_fact_view
SELECT * FROM bi_fact_view
