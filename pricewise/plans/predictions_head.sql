-- What the predictions_head job returns, over views named after the tables.
SELECT transaction_id, label, prediction, property_type, postcode_area, year
FROM scored_transfers WHERE model = 'Tuned RF' AND split = 'test'
ORDER BY transaction_id, label, prediction LIMIT 10000
