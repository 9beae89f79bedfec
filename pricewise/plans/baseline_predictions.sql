-- What the baseline_predictions job returns, over views named after the tables.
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
), valid AS (
  SELECT transaction_id, property_type, district, county, substring(postcode, 1, 2) AS postcode_area, year,
         CAST(price AS DOUBLE) AS label
  FROM c WHERE price IS NOT NULL AND price > 0 AND price < 10000000
), history AS (SELECT * FROM valid WHERE year <= 2022),
later AS (
  SELECT *, CASE WHEN year = 2023 THEN 'test' ELSE 'future' END AS split FROM valid WHERE year >= 2023
),
overall AS (SELECT avg(label) AS o FROM history),
scored AS (
  SELECT 'district_mean' AS model, l.transaction_id, l.split, l.year, l.property_type, l.postcode_area, l.label,
         coalesce(d.m, (SELECT o FROM overall)) AS prediction
  FROM later l LEFT JOIN (SELECT district, avg(label) AS m FROM history GROUP BY district) d ON l.district = d.district
  UNION ALL
  SELECT 'type_county_mean', l.transaction_id, l.split, l.year, l.property_type, l.postcode_area, l.label,
         coalesce(t.m, (SELECT o FROM overall))
  FROM later l LEFT JOIN (SELECT property_type, county, avg(label) AS m FROM history GROUP BY 1, 2) t
    ON l.property_type = t.property_type AND l.county = t.county
)
SELECT * FROM scored
