-- What the price_intervals job returns, over views named after the tables.
WITH once AS (
  SELECT DISTINCT ON (model, transaction_id) *, abs(label - prediction) AS off,
         CASE WHEN prediction < 200000 THEN '<200k' WHEN prediction < 400000 THEN '200k-400k' WHEN prediction < 600000 THEN '400k-600k'
              WHEN prediction < 1000000 THEN '600k-1M' ELSE '>1M' END AS band
  FROM scored_transfers
), ranked AS (
  SELECT model, property_type, band, off, row_number() OVER g AS r, count(*) OVER (PARTITION BY model, property_type, band) AS n
  FROM once WHERE split = 'test' WINDOW g AS (PARTITION BY model, property_type, band ORDER BY off)
), margins AS (
  SELECT model, property_type, band, off AS margin FROM ranked WHERE r = (9 * (n + 1) + 9) // 10
)
SELECT o.model, transaction_id, o.property_type, o.band, label, prediction, margin, prediction - margin AS low, prediction + margin AS high,
       off <= margin AS inside
FROM once o LEFT JOIN margins m ON m.model = o.model AND m.band = o.band AND m.property_type IS NOT DISTINCT FROM o.property_type
WHERE split = 'future'
