-- What the null_profile job returns, over views named after the tables.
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
), w AS (
SELECT count(*) AS total,
  count(*) FILTER (WHERE transaction_id IS NULL) AS n_transaction_id,
  count(*) FILTER (WHERE price IS NULL) AS n_price,
  count(*) FILTER (WHERE date_of_transfer IS NULL) AS n_date_of_transfer,
  count(*) FILTER (WHERE postcode IS NULL) AS n_postcode,
  count(*) FILTER (WHERE property_type IS NULL) AS n_property_type,
  count(*) FILTER (WHERE old_new IS NULL) AS n_old_new,
  count(*) FILTER (WHERE duration IS NULL) AS n_duration,
  count(*) FILTER (WHERE paon IS NULL) AS n_paon,
  count(*) FILTER (WHERE saon IS NULL) AS n_saon,
  count(*) FILTER (WHERE street IS NULL) AS n_street,
  count(*) FILTER (WHERE locality IS NULL) AS n_locality,
  count(*) FILTER (WHERE town_city IS NULL) AS n_town_city,
  count(*) FILTER (WHERE district IS NULL) AS n_district,
  count(*) FILTER (WHERE county IS NULL) AS n_county,
  count(*) FILTER (WHERE ppd_category IS NULL) AS n_ppd_category,
  count(*) FILTER (WHERE record_status IS NULL) AS n_record_status,
  count(*) FILTER (WHERE year IS NULL) AS n_year,
  count(*) FILTER (WHERE month IS NULL) AS n_month
FROM c
)
SELECT 'transaction_id' AS column_name, n_transaction_id AS null_count, round_even(100.0 * n_transaction_id / total, 2) AS null_pct, total AS total_rows FROM w
UNION ALL
SELECT 'price' AS column_name, n_price AS null_count, round_even(100.0 * n_price / total, 2) AS null_pct, total AS total_rows FROM w
UNION ALL
SELECT 'date_of_transfer' AS column_name, n_date_of_transfer AS null_count, round_even(100.0 * n_date_of_transfer / total, 2) AS null_pct, total AS total_rows FROM w
UNION ALL
SELECT 'postcode' AS column_name, n_postcode AS null_count, round_even(100.0 * n_postcode / total, 2) AS null_pct, total AS total_rows FROM w
UNION ALL
SELECT 'property_type' AS column_name, n_property_type AS null_count, round_even(100.0 * n_property_type / total, 2) AS null_pct, total AS total_rows FROM w
UNION ALL
SELECT 'old_new' AS column_name, n_old_new AS null_count, round_even(100.0 * n_old_new / total, 2) AS null_pct, total AS total_rows FROM w
UNION ALL
SELECT 'duration' AS column_name, n_duration AS null_count, round_even(100.0 * n_duration / total, 2) AS null_pct, total AS total_rows FROM w
UNION ALL
SELECT 'paon' AS column_name, n_paon AS null_count, round_even(100.0 * n_paon / total, 2) AS null_pct, total AS total_rows FROM w
UNION ALL
SELECT 'saon' AS column_name, n_saon AS null_count, round_even(100.0 * n_saon / total, 2) AS null_pct, total AS total_rows FROM w
UNION ALL
SELECT 'street' AS column_name, n_street AS null_count, round_even(100.0 * n_street / total, 2) AS null_pct, total AS total_rows FROM w
UNION ALL
SELECT 'locality' AS column_name, n_locality AS null_count, round_even(100.0 * n_locality / total, 2) AS null_pct, total AS total_rows FROM w
UNION ALL
SELECT 'town_city' AS column_name, n_town_city AS null_count, round_even(100.0 * n_town_city / total, 2) AS null_pct, total AS total_rows FROM w
UNION ALL
SELECT 'district' AS column_name, n_district AS null_count, round_even(100.0 * n_district / total, 2) AS null_pct, total AS total_rows FROM w
UNION ALL
SELECT 'county' AS column_name, n_county AS null_count, round_even(100.0 * n_county / total, 2) AS null_pct, total AS total_rows FROM w
UNION ALL
SELECT 'ppd_category' AS column_name, n_ppd_category AS null_count, round_even(100.0 * n_ppd_category / total, 2) AS null_pct, total AS total_rows FROM w
UNION ALL
SELECT 'record_status' AS column_name, n_record_status AS null_count, round_even(100.0 * n_record_status / total, 2) AS null_pct, total AS total_rows FROM w
UNION ALL
SELECT 'year' AS column_name, n_year AS null_count, round_even(100.0 * n_year / total, 2) AS null_pct, total AS total_rows FROM w
UNION ALL
SELECT 'month' AS column_name, n_month AS null_count, round_even(100.0 * n_month / total, 2) AS null_pct, total AS total_rows FROM w
