-- Fixed lead times of stale made-to-order variants.
WITH dummy AS (SELECT 1)
,
third_party AS (
  SELECT DISTINCT item_id AS variantId, 0 AS newIsMin, 1 AS NewOssMin
  FROM item_supplier
  WHERE supplier_id = 2356 AND quantity_available > 0 AND sort_priority < 80
),
stale AS (
  SELECT DISTINCT item_id AS variantId, in_stock_min_days_until_shipment AS newIsMin,
         out_of_stock_min_days_until_shipment AS NewOssMin
  FROM item_supplier
  WHERE date_diff('day', CAST(modified_date AS DATE), DATE '2024-07-01') > 30
    AND in_stock_max_days_until_shipment - in_stock_min_days_until_shipment > 5
),
mto AS (
  SELECT v.variant_id,
         CASE WHEN v.variant_id = 7231279 THEN 115 WHEN v.brand_id = 11173 THEN 5 WHEN v.brand_id = 10172 THEN 60
              WHEN v.vendor_id = 1895 THEN 20 ELSE 10 END AS base,
         s.out_of_stock_min_days_until_shipment AS cur
  FROM product_variant v
  JOIN item_supplier s ON s.item_id = v.variant_id
  WHERE v.fitment_type_id = 'CMTOR' AND v.brand_id NOT IN (10129, 10028)
    AND date_diff('day', CAST(s.modified_date AS DATE), DATE '2024-07-01') > 30
),
made_to_order AS (
  SELECT DISTINCT variant_id AS variantId, base AS newIsMin,
         CASE WHEN cur IS NOT NULL AND cur <> base THEN base ELSE base + 15 END AS NewOssMin
  FROM mto
)
SELECT variantId, CAST(newIsMin AS INTEGER) AS newIsMin, CAST(NewOssMin AS INTEGER) AS NewOssMin FROM made_to_order
