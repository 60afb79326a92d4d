-- Settings older than 30 days whose in-stock window exceeds 5 days, unchanged.
SELECT DISTINCT item_id AS variantId,
       CAST(in_stock_min_days_until_shipment AS INTEGER) AS newIsMin,
       CAST(out_of_stock_min_days_until_shipment AS INTEGER) AS NewOssMin
FROM item_supplier
WHERE date_diff('day', CAST(modified_date AS DATE), DATE '2024-07-01') > 30
  AND in_stock_max_days_until_shipment - in_stock_min_days_until_shipment > 5
