-- What the build_features_basic job returns, over views named after the tables.
WITH parsed AS (
  SELECT transaction_id, price, property_type, old_new, duration,
    CASE WHEN regexp_full_match(date_of_transfer, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2})?')
         THEN CAST(coalesce(try_strptime(date_of_transfer, '%Y-%m-%d %H:%M'),
                            try_strptime(date_of_transfer, '%Y-%m-%d')) AS DATE) END AS d
  FROM transfers
), fit AS (
  SELECT row_number() OVER () AS rid, * FROM parsed WHERE d IS NOT NULL
), values_ranked AS (
  SELECT col, value, row_number() OVER (PARTITION BY col ORDER BY n DESC, value) - 1 AS idx
  FROM (
    SELECT col, value, count(*) AS n FROM (
      SELECT 'property_type' AS col, property_type AS value FROM fit
      UNION ALL SELECT 'old_new', old_new FROM fit
      UNION ALL SELECT 'duration', duration FROM fit
    ) WHERE value IS NOT NULL GROUP BY 1, 2
  )
), slots AS (
  SELECT col, value,
         5 + idx + CASE col WHEN 'property_type' THEN 0
                            WHEN 'old_new' THEN (SELECT count(*) FROM values_ranked WHERE col = 'property_type')
                            ELSE (SELECT count(*) FROM values_ranked WHERE col IN ('property_type', 'old_new')) END
           AS slot
  FROM values_ranked
), long AS (
  SELECT rid, 0 AS slot, CAST(year(d) AS DOUBLE) AS v FROM fit
  UNION ALL SELECT rid, 1, CAST(month(d) AS DOUBLE) FROM fit
  UNION ALL SELECT rid, 2, CAST(quarter(d) AS DOUBLE) FROM fit
  UNION ALL SELECT rid, 3, CAST(dayofweek(d) + 1 AS DOUBLE) FROM fit
  UNION ALL SELECT rid, 4, CAST(d - DATE '2019-01-01' AS DOUBLE) FROM fit
  UNION ALL
  SELECT f.rid, s.slot,
         CASE WHEN (s.col = 'property_type' AND f.property_type = s.value)
                OR (s.col = 'old_new' AND f.old_new = s.value)
                OR (s.col = 'duration' AND f.duration = s.value) THEN 1.0 ELSE 0.0 END
  FROM fit f CROSS JOIN slots s
), spread AS (SELECT slot, stddev_samp(v) AS sd FROM long GROUP BY slot),
scaled AS (
  SELECT l.rid, l.slot, CASE WHEN s.sd > 0 THEN l.v / s.sd ELSE 0.0 END AS x
  FROM long l JOIN spread s USING (slot)
)
SELECT f.transaction_id, f.price AS label, list(x ORDER BY sc.slot) AS features
FROM fit f JOIN scaled sc USING (rid)
WHERE f.price IS NOT NULL AND f.price > 0 AND f.price < 10000000
GROUP BY f.rid, f.transaction_id, f.price
