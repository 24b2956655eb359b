-- uses: sales
-- Every day from the first sale to the last, numbered from 0, with the number of such days.
SELECT first_day + day::INT AS full_date, day, days
FROM (
    SELECT min(full_date) AS first_day, max(full_date) - min(full_date) + 1 AS days, unnest(range(days)) AS day
    FROM sales
)
