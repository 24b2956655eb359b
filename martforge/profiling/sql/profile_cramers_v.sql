-- uses: associations
SELECT * EXCLUDE (is_mixed) FROM associations WHERE NOT is_mixed
