-- What the malformed_lines job returns, over views named after the tables.
WITH firsts AS (
  SELECT file_name, min(line_no) AS first_no FROM transfer_lines GROUP BY file_name
), parsed AS (
  SELECT l.line_no, l.file_name, l.line, f.first_no,
         length(regexp_replace(l.line, '"[^"]*"', '', 'g'))
           - length(replace(regexp_replace(l.line, '"[^"]*"', '', 'g'), ',', '')) + 1 AS n_fields,
         regexp_extract(l.line, '^(?:"(?:[^"]|"")*"|[^,]*),("(?:[^"]|"")*"|[^,]*)', 1) AS price_raw
  FROM transfer_lines l JOIN firsts f USING (file_name)
), priced AS (
  SELECT *,
         CASE WHEN starts_with(price_raw, '"') THEN replace(price_raw[2:-2], '""', '"') ELSE price_raw END AS price_text
  FROM parsed
)
SELECT line_no, file_name, line,
       CASE WHEN n_fields <> 16 THEN 'field_count' ELSE 'price' END AS reason
FROM priced
WHERE line_no <> first_no AND line <> ''
  AND (n_fields <> 16
       OR NOT (price_text = '' OR (regexp_full_match(price_text, '-?[0-9]+')
                                   AND TRY_CAST(price_text AS INTEGER) IS NOT NULL)))
