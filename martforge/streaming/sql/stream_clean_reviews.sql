-- uses: clean_reviews
SELECT * FROM clean_reviews
