-- What the best_model job returns, over views named after the tables.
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
), t AS (SELECT * FROM e WHERE split = 'test'), m AS (SELECT model, count(*) AS n, avg(residual * residual) AS mse, sqrt(avg(residual * residual)) AS rmse,
       avg(absolute_error) AS mae,
       CASE WHEN var_pop(CAST(label AS DOUBLE)) <> 0 THEN 1 - avg(residual * residual) / var_pop(CAST(label AS DOUBLE)) END AS r2 FROM t GROUP BY 1)
SELECT model, r2, rmse FROM m WHERE r2 IS NOT NULL
ORDER BY r2 DESC, CASE model WHEN 'Linear Regression' THEN 0 WHEN 'Decision Tree' THEN 1 WHEN 'Random Forest' THEN 2
         WHEN 'GBT' THEN 3 WHEN 'Tuned RF' THEN 4 ELSE 5 END, model LIMIT 1
