WITH parsed AS (
  SELECT review_score,
         CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
              THEN TRY_CAST(replace(review_creation_date, 'T', ' ') AS TIMESTAMP) END AS created
  FROM order_reviews)
SELECT strftime(created, '%Y-%m') AS year_month, avg(review_score) AS avg_review_score
FROM parsed
WHERE review_score IS NOT NULL AND created IS NOT NULL
GROUP BY 1
ORDER BY 1
