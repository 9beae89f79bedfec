-- What the apply_record_changes job returns, over views named after the tables.
-- A price tie left by the dedupe rules goes to the largest row by the remaining columns in order.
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
), base AS (SELECT transaction_id, price, date_of_transfer, postcode, property_type, old_new, duration, paon, saon, street, locality, town_city, district, county, ppd_category, record_status FROM ranked WHERE rn = 1),
last AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY published_at DESC, line_no DESC) AS k
  FROM transfer_updates
), feed AS (SELECT * FROM last WHERE k = 1)
SELECT f.transaction_id, f.price, f.date_of_transfer, f.postcode, f.property_type, f.old_new, f.duration, f.paon, f.saon, f.street, f.locality, f.town_city, f.district, f.county, f.ppd_category, f.record_status, CAST(f.published_at AS TIMESTAMP) AS last_published_at
FROM feed f WHERE f.record_status <> 'D'
UNION ALL
SELECT b.transaction_id, b.price, b.date_of_transfer, b.postcode, b.property_type, b.old_new, b.duration, b.paon, b.saon, b.street, b.locality, b.town_city, b.district, b.county, b.ppd_category, b.record_status, CAST(NULL AS TIMESTAMP)
FROM base b WHERE b.transaction_id NOT IN (SELECT transaction_id FROM feed)
