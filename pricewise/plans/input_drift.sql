-- What the input_drift job returns, over views named after the tables.
WITH sold AS (
  SELECT trim(property_type, ' ') AS property_type, trim(old_new, ' ') AS old_new, trim(duration, ' ') AS duration, county,
         substr(trim(postcode, ' '), 1, 2) AS postcode_area,
         CASE WHEN price < 200000 THEN '<200k' WHEN price < 400000 THEN '200k-400k' WHEN price < 600000 THEN '400k-600k'
              WHEN price < 1000000 THEN '600k-1M' ELSE '>1M' END AS price_range,
         CASE WHEN regexp_full_match(date_of_transfer, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2})?')
              THEN CAST(coalesce(try_strptime(date_of_transfer, '%Y-%m-%d %H:%M'), try_strptime(date_of_transfer, '%Y-%m-%d')) AS DATE) END AS day
  FROM transfers WHERE price > 0 AND price < 10000000
), long AS (
  SELECT CASE WHEN year(day) > 2022 THEN date_trunc('month', day) END AS month, unnest([
    {'input': 'property_type', 'value': property_type}, {'input': 'old_new', 'value': old_new}, {'input': 'duration', 'value': duration},
    {'input': 'county', 'value': county}, {'input': 'postcode_area', 'value': postcode_area}, {'input': 'price_range', 'value': price_range}],
    recursive := true)
  FROM sold WHERE day IS NOT NULL
), counts AS (
  SELECT input, month, value, count(*) AS n FROM long GROUP BY ALL
), shares AS (
  SELECT *, n / sum(n) OVER (PARTITION BY input, month) AS share FROM counts
), months AS (
  SELECT input, month, sum(n) AS sales FROM counts WHERE month IS NOT NULL GROUP BY ALL
), compared AS (
  SELECT m.input, m.month, m.sales, v.value, coalesce(s.share, 0) AS p, coalesce(t.share, 0) AS q
  FROM months m JOIN (SELECT DISTINCT input, value FROM counts) v ON v.input = m.input
  LEFT JOIN shares s ON s.input = m.input AND s.month = m.month AND s.value IS NOT DISTINCT FROM v.value
  LEFT JOIN shares t ON t.input = m.input AND t.month IS NULL AND t.value IS NOT DISTINCT FROM v.value
)
SELECT input, CAST(month AS DATE) AS month, CAST(sales AS BIGINT) AS sales,
       CASE WHEN sum(q) > 0 THEN sum(CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) ELSE 0 END + CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) ELSE 0 END) / 2
       END AS drift,
       sum(CASE WHEN q = 0 THEN p ELSE 0 END) AS new_share
FROM compared GROUP BY input, month, sales
