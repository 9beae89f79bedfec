-- What the build_features_full job returns, over views named after the tables.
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
), cr AS (
  SELECT row_number() OVER () AS rid, *, substring(postcode, 1, 2) AS postcode_area FROM c
), a AS (
  SELECT postcode_area AS k, avg(price) AS m, count(*) AS n, stddev_samp(price) AS s FROM cr GROUP BY 1
), dd AS (SELECT district AS k, avg(price) AS m, count(*) AS n FROM cr GROUP BY 1
), ty AS (SELECT property_type AS k1, year AS k2, avg(price) AS m FROM cr GROUP BY 1, 2
), rows AS (
  SELECT cr.rid, cr.transaction_id, cr.price, cr.date_of_transfer, cr.year, cr.month,
    CAST(quarter(cr.date_of_transfer) AS INTEGER) AS quarter,
    CAST(dayofweek(cr.date_of_transfer) + 1 AS INTEGER) AS day_of_week,
    CASE WHEN dayofweek(cr.date_of_transfer) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
    CAST(cr.date_of_transfer - DATE '2019-01-01' AS INTEGER) AS days_since_2019,
    CASE WHEN cr.locality IS NOT NULL THEN 1 ELSE 0 END AS has_locality,
    CASE WHEN cr.street IS NOT NULL THEN 1 ELSE 0 END AS has_street,
    coalesce(a.m, 0) AS area_avg_price, coalesce(a.n, 0) AS area_transaction_count,
    coalesce(a.s, 0) AS area_price_stddev, coalesce(dd.m, 0) AS district_avg_price,
    coalesce(dd.n, 0) AS district_transaction_count, coalesce(ty.m, 0) AS property_year_avg_price,
    coalesce(CASE WHEN a.m <> 0 THEN (cr.price - a.m) / a.m END, 0) AS price_vs_area_avg,
    coalesce(CASE WHEN dd.m <> 0 THEN (cr.price - dd.m) / dd.m END, 0) AS price_vs_district_avg,
    coalesce(CASE WHEN ty.m <> 0 THEN (cr.price - ty.m) / ty.m END, 0) AS price_vs_property_avg,
    cr.property_type, cr.old_new, cr.duration, cr.postcode_area, coalesce(cr.county, 'UNKNOWN') AS county
  FROM cr
  LEFT JOIN a ON cr.postcode_area = a.k
  LEFT JOIN dd ON cr.district = dd.k
  LEFT JOIN ty ON cr.property_type = ty.k1 AND cr.year = ty.k2
), values_ranked AS (
  SELECT col, value, row_number() OVER (PARTITION BY col ORDER BY n DESC, value) - 1 AS idx
  FROM (
    SELECT col, value, count(*) AS n FROM (
      SELECT 'property_type' AS col, property_type AS value FROM rows
      UNION ALL SELECT 'old_new' AS col, old_new AS value FROM rows
      UNION ALL SELECT 'duration' AS col, duration AS value FROM rows
      UNION ALL SELECT 'postcode_area' AS col, postcode_area AS value FROM rows
      UNION ALL SELECT 'county' AS col, county AS value FROM rows
    ) WHERE value IS NOT NULL GROUP BY 1, 2
  )
), slots AS (
  SELECT col, value, 17 + idx + CASE col
         WHEN 'property_type' THEN 0
         WHEN 'old_new' THEN (SELECT count(*) FROM values_ranked WHERE col IN ('property_type'))
         WHEN 'duration' THEN (SELECT count(*) FROM values_ranked WHERE col IN ('property_type', 'old_new'))
         WHEN 'postcode_area' THEN (SELECT count(*) FROM values_ranked WHERE col IN ('property_type', 'old_new', 'duration'))
         WHEN 'county' THEN (SELECT count(*) FROM values_ranked WHERE col IN ('property_type', 'old_new', 'duration', 'postcode_area'))
         END AS slot
  FROM values_ranked
), fit AS (SELECT * FROM rows WHERE date_of_transfer IS NOT NULL
), long AS (
  SELECT rid, 0 AS slot, CAST(year AS DOUBLE) AS v FROM fit
  UNION ALL SELECT rid, 1 AS slot, CAST(month AS DOUBLE) AS v FROM fit
  UNION ALL SELECT rid, 2 AS slot, CAST(quarter AS DOUBLE) AS v FROM fit
  UNION ALL SELECT rid, 3 AS slot, CAST(day_of_week AS DOUBLE) AS v FROM fit
  UNION ALL SELECT rid, 4 AS slot, CAST(is_weekend AS DOUBLE) AS v FROM fit
  UNION ALL SELECT rid, 5 AS slot, CAST(days_since_2019 AS DOUBLE) AS v FROM fit
  UNION ALL SELECT rid, 6 AS slot, CAST(has_locality AS DOUBLE) AS v FROM fit
  UNION ALL SELECT rid, 7 AS slot, CAST(has_street AS DOUBLE) AS v FROM fit
  UNION ALL SELECT rid, 8 AS slot, CAST(area_avg_price AS DOUBLE) AS v FROM fit
  UNION ALL SELECT rid, 9 AS slot, CAST(area_transaction_count AS DOUBLE) AS v FROM fit
  UNION ALL SELECT rid, 10 AS slot, CAST(area_price_stddev AS DOUBLE) AS v FROM fit
  UNION ALL SELECT rid, 11 AS slot, CAST(district_avg_price AS DOUBLE) AS v FROM fit
  UNION ALL SELECT rid, 12 AS slot, CAST(district_transaction_count AS DOUBLE) AS v FROM fit
  UNION ALL SELECT rid, 13 AS slot, CAST(property_year_avg_price AS DOUBLE) AS v FROM fit
  UNION ALL SELECT rid, 14 AS slot, CAST(price_vs_area_avg AS DOUBLE) AS v FROM fit
  UNION ALL SELECT rid, 15 AS slot, CAST(price_vs_district_avg AS DOUBLE) AS v FROM fit
  UNION ALL SELECT rid, 16 AS slot, CAST(price_vs_property_avg AS DOUBLE) AS v FROM fit
  UNION ALL
  SELECT f.rid, s.slot,
         CASE WHEN (s.col = 'property_type' AND f.property_type = s.value)
                OR (s.col = 'old_new' AND f.old_new = s.value)
                OR (s.col = 'duration' AND f.duration = s.value)
                OR (s.col = 'postcode_area' AND f.postcode_area = s.value)
                OR (s.col = 'county' AND f.county = s.value) THEN 1.0 ELSE 0.0 END
  FROM fit f CROSS JOIN slots s
), spread AS (SELECT slot, stddev_samp(v) AS sd FROM long GROUP BY slot),
scaled AS (
  SELECT l.rid, l.slot, CASE WHEN s.sd > 0 THEN l.v / s.sd ELSE 0.0 END AS x
  FROM long l JOIN spread s USING (slot)
)
SELECT f.transaction_id, f.price AS label, list(x ORDER BY sc.slot) AS features, f.year, f.property_type,
       f.postcode_area
FROM fit f JOIN scaled sc USING (rid)
WHERE f.price IS NOT NULL AND f.price > 0 AND f.price < 10000000
GROUP BY f.rid, f.transaction_id, f.price, f.year, f.property_type, f.postcode_area
