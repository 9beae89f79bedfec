-- What the group_features job returns, over views named after the tables.
WITH clean AS (
  SELECT transaction_id, price,
    CASE WHEN regexp_full_match(date_of_transfer, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2})?')
         THEN CAST(coalesce(try_strptime(date_of_transfer, '%Y-%m-%d %H:%M'),
                            try_strptime(date_of_transfer, '%Y-%m-%d')) AS DATE) END AS date_of_transfer,
    trim(postcode, ' ') AS postcode, trim(property_type, ' ') AS property_type,
    trim(old_new, ' ') AS old_new, trim(duration, ' ') AS duration,
    paon, saon, street, locality, town_city, district, county, ppd_category, record_status
  FROM transfers
), c AS (
  SELECT *, CAST(year(date_of_transfer) AS INTEGER) AS year, CAST(month(date_of_transfer) AS INTEGER) AS month
  FROM clean
), a AS (
  SELECT substring(postcode, 1, 2) AS k, avg(price) AS m, count(*) AS n, stddev_samp(price) AS s FROM c GROUP BY 1
), d AS (SELECT district AS k, avg(price) AS m, count(*) AS n FROM c GROUP BY 1
), ty AS (SELECT property_type AS k1, year AS k2, avg(price) AS m FROM c GROUP BY 1, 2)
SELECT c.transaction_id, c.price,
  coalesce(a.m, 0) AS area_avg_price, coalesce(a.n, 0) AS area_transaction_count, coalesce(a.s, 0) AS area_price_stddev,
  coalesce(d.m, 0) AS district_avg_price, coalesce(d.n, 0) AS district_transaction_count,
  coalesce(ty.m, 0) AS property_year_avg_price,
  coalesce(CASE WHEN a.m <> 0 THEN (c.price - a.m) / a.m END, 0) AS price_vs_area_avg,
  coalesce(CASE WHEN d.m <> 0 THEN (c.price - d.m) / d.m END, 0) AS price_vs_district_avg,
  coalesce(CASE WHEN ty.m <> 0 THEN (c.price - ty.m) / ty.m END, 0) AS price_vs_property_avg
FROM c
LEFT JOIN a ON substring(c.postcode, 1, 2) = a.k
LEFT JOIN d ON c.district = d.k
LEFT JOIN ty ON c.property_type = ty.k1 AND c.year = ty.k2
