-- What the price_index job returns, over views named after the tables.
WITH RECURSIVE flagged AS (
  SELECT *,
         max(CASE WHEN record_status = 'D' THEN 1 ELSE 0 END) OVER (PARTITION BY transaction_id) AS deleted
  FROM transfers
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY transaction_id
           ORDER BY coalesce(record_status = 'C', false) DESC, price IS NOT NULL DESC, price DESC NULLS LAST,
                    date_of_transfer DESC NULLS LAST, postcode DESC NULLS LAST, property_type DESC NULLS LAST, old_new DESC NULLS LAST, duration DESC NULLS LAST, paon DESC NULLS LAST, saon DESC NULLS LAST, street DESC NULLS LAST, locality DESC NULLS LAST, town_city DESC NULLS LAST, district DESC NULLS LAST, county DESC NULLS LAST, ppd_category DESC NULLS LAST, record_status DESC NULLS LAST) AS rn
  FROM flagged WHERE deleted = 0
), current_sales AS (
  SELECT transaction_id, price, trim(postcode, ' ') AS postcode, trim(property_type, ' ') AS property_type,
         district, county,
    CASE WHEN regexp_full_match(date_of_transfer, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2})?')
         THEN CAST(coalesce(try_strptime(date_of_transfer, '%Y-%m-%d %H:%M'),
                            try_strptime(date_of_transfer, '%Y-%m-%d')) AS DATE) END AS day
  FROM ranked WHERE rn = 1 AND price > 0 AND price < 10000000
), sold AS (
  SELECT 'county' AS level, county, district, property_type, year(day) AS y, ln(price) AS lp
  FROM current_sales WHERE year(day) >= 2019
  UNION ALL
  SELECT 'country', NULL, district, property_type, year(day), ln(price)
  FROM current_sales WHERE year(day) >= 2019
), cells AS (
  SELECT level, county, district, property_type, y, count(*) AS n, avg(lp) AS m FROM sold GROUP BY ALL
), growth AS (
  SELECT b.level, b.county, b.y, sum((b.m - a.m) * a.n * b.n / (a.n + b.n)) / sum(a.n * b.n / (a.n + b.n)) AS g
  FROM cells a JOIN cells b
    ON a.level = b.level AND a.county IS NOT DISTINCT FROM b.county AND a.district IS NOT DISTINCT FROM b.district
   AND a.property_type IS NOT DISTINCT FROM b.property_type AND b.y = a.y + 1
  GROUP BY ALL
), areas AS (
  SELECT level, county, y, count(*) AS sales FROM sold GROUP BY ALL
), chain AS (
  SELECT level, county, y, CAST(100 AS DOUBLE) AS idx FROM areas WHERE y = 2019
  UNION ALL
  SELECT c.level, c.county, g.y, c.idx * exp(g.g)
  FROM chain c JOIN growth g ON g.level = c.level AND g.county IS NOT DISTINCT FROM c.county AND g.y = c.y + 1
)
SELECT a.level, a.county, CAST(a.y AS INTEGER) AS year, a.sales, c.idx AS price_index
FROM areas a LEFT JOIN chain c ON c.level = a.level AND c.county IS NOT DISTINCT FROM a.county AND c.y = a.y
