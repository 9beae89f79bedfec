-- What the comparable_valuations job returns, over views named after the tables.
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
), placed AS (
  SELECT transaction_id, price, day, property_type,
         translate(substring(postcode, 1, 4), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS place
  FROM current_sales WHERE day IS NOT NULL
), pairs AS (
  SELECT v.transaction_id, s.price,
         row_number() OVER (PARTITION BY v.transaction_id ORDER BY s.day DESC, s.transaction_id) AS nth
  FROM placed v JOIN placed s
    ON s.property_type = v.property_type AND s.place = v.place AND s.day < v.day
  WHERE year(v.day) >= 2023 AND v.property_type <> '' AND v.place <> ''
), valued AS (
  SELECT transaction_id, count(*) AS n, median(price) AS estimate FROM pairs WHERE nth <= 5 GROUP BY transaction_id
)
SELECT p.transaction_id, p.price, CAST(coalesce(v.n, 0) AS INTEGER) AS comparables, v.estimate
FROM placed p LEFT JOIN valued v USING (transaction_id)
WHERE year(p.day) >= 2023
