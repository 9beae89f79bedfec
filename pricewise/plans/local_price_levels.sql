-- What the local_price_levels job returns, over views named after the tables.
WITH flagged AS (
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
), priced AS (
  SELECT translate(postcode, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code, ln(price) AS y
  FROM current_sales WHERE postcode <> ''
), country AS (
  SELECT count(*) AS n, avg(y) AS mean FROM priced
), area AS (
  SELECT substr(code, 1, 2) AS place, count(*) AS n, avg(y) AS mean, var_pop(y) * count(*) AS spread FROM priced GROUP BY 1
), area_spread AS (
  SELECT sum(spread) / nullif(sum(a.n) - count(*), 0) AS v,
         (sum(a.n * (a.mean - c.mean) ** 2) - (count(*) - 1) * v) / nullif(sum(a.n) - sum(a.n * a.n / c.n), 0) AS b
  FROM area a, country c
), area_level AS (
  SELECT place, a.n, a.mean, coalesce(CASE WHEN b > 0 THEN a.n / (a.n + v / b) ELSE 0 END, 0) AS w, w * a.mean + (1 - w) * c.mean AS s
  FROM area a, area_spread, country c
), district AS (
  SELECT substr(code, 1, 4) AS place, substr(code, 1, 2) AS parent, count(*) AS n, avg(y) AS mean, var_pop(y) * count(*) AS spread
  FROM priced GROUP BY 1, 2
), district_spread AS (
  SELECT sum(d.spread) / nullif(sum(d.n) - count(*), 0) AS v,
         (sum(d.n * (d.mean - a.mean) ** 2) - (count(*) - count(DISTINCT parent)) * v) / nullif(sum(d.n) - sum(d.n * d.n / a.n), 0) AS b
  FROM district d JOIN area a ON a.place = d.parent
), district_level AS (
  SELECT d.place, d.n, d.mean, coalesce(CASE WHEN b > 0 THEN d.n / (d.n + v / b) ELSE 0 END, 0) AS own, own * d.mean + (1 - own) * a.s AS s
  FROM district d JOIN area_level a ON a.place = d.parent, district_spread
)
SELECT 'area' AS level, place, n AS sales, exp(mean) AS own_price, exp(s) AS price_level FROM area_level
UNION ALL
SELECT 'district', place, n, exp(mean), exp(s) FROM district_level
