-- What the error_box_stats job returns, over views named after the tables.
WITH e AS (
  SELECT model, transaction_id, split, year, property_type, postcode_area, label, prediction,
         CAST(label AS DOUBLE) - prediction AS residual,
         abs(CAST(label AS DOUBLE) - prediction) AS absolute_error,
         CASE WHEN label <> 0 THEN abs(CAST(label AS DOUBLE) - prediction) / CAST(label AS DOUBLE) * 100 END AS percentage_error,
         CASE WHEN label IS NULL THEN NULL
              WHEN abs(CAST(label AS DOUBLE) - prediction) < 50000 THEN 'Low'
              WHEN abs(CAST(label AS DOUBLE) - prediction) < 100000 THEN 'Medium' ELSE 'High' END AS error_category,
         CASE WHEN label IS NULL THEN NULL WHEN label < 200000 THEN '<200k' WHEN label < 400000 THEN '200k-400k'
              WHEN label < 600000 THEN '400k-600k' WHEN label < 1000000 THEN '600k-1M' ELSE '>1M' END AS price_range
  FROM scored_transfers
), t AS (SELECT * FROM e WHERE split = 'test')
SELECT model, property_type, count(*) AS count, sqrt(avg(residual * residual)) AS rmse,
       min(absolute_error) AS min_abs_error, quantile_cont(absolute_error, 0.25) AS q1_abs_error,
       quantile_cont(absolute_error, 0.5) AS median_abs_error, quantile_cont(absolute_error, 0.75) AS q3_abs_error,
       max(absolute_error) AS max_abs_error
FROM t GROUP BY 1, 2
