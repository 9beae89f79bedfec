-- What the area_stats job returns, over views named after the tables.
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
)
SELECT substring(postcode, 1, 2) AS postcode_area, avg(price) AS area_avg_price,
       count(*) AS area_transaction_count, stddev_samp(price) AS area_price_stddev
FROM c GROUP BY 1
