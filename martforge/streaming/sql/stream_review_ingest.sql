-- uses: review_record_outcomes, ingest_review_csv
SELECT file_name, count(*) FILTER (outcome = 'accepted') AS accepted_count,
    count(*) FILTER (outcome = 'rejected') AS rejected_count, count(*) FILTER (outcome = 'skipped') AS skipped_count,
    count(review_score) AS scored_count
FROM review_record_outcomes LEFT JOIN ingest_review_csv USING (source_row, file_name)
GROUP BY file_name
