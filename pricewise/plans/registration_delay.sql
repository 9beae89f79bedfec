-- What the registration_delay job returns, over views named after the tables.
WITH sold AS (
  SELECT date_trunc('month', day) AS sale_month, date_trunc('month', published_at) AS published FROM (
    SELECT published_at, CASE WHEN regexp_full_match(date_of_transfer, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2})?')
              THEN CAST(coalesce(try_strptime(date_of_transfer, '%Y-%m-%d %H:%M'), try_strptime(date_of_transfer, '%Y-%m-%d')) AS DATE) END AS day
    FROM (SELECT DISTINCT * FROM transfer_updates WHERE coalesce(record_status NOT IN ('C', 'D'), true)))
  WHERE year(day) >= 2019
), counts AS (
  SELECT sale_month, date_diff('month', sale_month, published) AS delay, count(*) AS n FROM sold WHERE sale_month <= published GROUP BY ALL
), months AS (
  SELECT sale_month, sum(n) AS registered,
         date_diff('month', sale_month, (SELECT date_trunc('month', max(published_at)) FROM transfer_updates)) AS age
  FROM counts GROUP BY ALL
), growth AS (
  SELECT d, sum(CASE WHEN delay <= d + 1 THEN n ELSE 0 END) / nullif(sum(CASE WHEN delay <= d THEN n ELSE 0 END), 0) AS growth
  FROM counts JOIN months USING (sale_month) JOIN range(0, 2000) r(d) ON d < age GROUP BY d
), needed AS (
  SELECT sale_month, product(growth) AS factor, count(*) = count(growth) AS known FROM months JOIN growth ON d >= age GROUP BY ALL
)
SELECT CAST(sale_month AS DATE) AS sale_month, CAST(age AS INTEGER) AS age, CAST(registered AS BIGINT) AS registered,
       CASE WHEN coalesce(known, true) THEN registered * coalesce(factor, 1) END AS expected,
       CASE WHEN coalesce(known, true) THEN registered * coalesce(factor, 1) - registered END AS outstanding
FROM months LEFT JOIN needed USING (sale_month)
