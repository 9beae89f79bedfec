-- What the merge_history job returns, over views named after the tables.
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
), months AS (
  SELECT published_at, row_number() OVER (ORDER BY published_at) AS version
  FROM (SELECT DISTINCT published_at FROM transfer_updates)
), acts AS (
  SELECT transaction_id, version, arg_max(coalesce(record_status, ''), line_no) <> 'D' AS present
  FROM transfer_updates JOIN months USING (published_at) GROUP BY ALL
  UNION ALL
  SELECT transaction_id, 0, true FROM ranked WHERE rn = 1
), steps AS (
  SELECT version, present,
         coalesce(lag(present) OVER (PARTITION BY transaction_id ORDER BY version), false) AS was_present
  FROM acts
), counts AS (
  SELECT version, count(*) FILTER (present AND NOT was_present) AS inserted,
         count(*) FILTER (present AND was_present) AS replaced,
         count(*) FILTER (NOT present AND was_present) AS deleted
  FROM steps GROUP BY version
)
SELECT version, published_at, inserted, replaced, deleted,
       CAST(sum(inserted - deleted) OVER (ORDER BY version) AS BIGINT) AS total_rows
FROM counts LEFT JOIN months USING (version)
