-- Union of the four branches, out-of-stock clamped at 0, deduplicated.
WITH lines AS (
  SELECT ordr_id, ordr_item_id, variant_id, vendor_id, fulfillment_vendor_id
  FROM ordr_item
  WHERE sale_date > TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 45 DAY
    AND sale_date < TIMESTAMP '2024-07-01 00:00:00'
    AND ordr_type_id = 'ordr'
    AND ordr_item_status_id NOT IN ('CNCL', 'AWAIT', 'APPR')
),
hist0 AS (
  SELECT DISTINCT
         l.ordr_id, l.variant_id, v.vendor_id AS OEM_Number, v.modified_date, v.modified_bs_user_id,
         v.display_status_id, l.vendor_id, l.fulfillment_vendor_id, fs.supplier_id AS FirstSort,
         CASE WHEN po.purchase_ordr_status_id = 'COMPL' THEN po.purchase_ordr_date END AS purchase_ordr_date,
         sh.create_date,
         st.in_stock_min_days_until_shipment AS in_stock_min,
         st.in_stock_max_days_until_shipment AS in_stock_max,
         st.out_of_stock_min_days_until_shipment AS out_of_stock_min,
         st.out_of_stock_max_days_until_shipment AS out_of_stock_max,
         CAST(CASE WHEN st.inventory_behavior_type_id = 'ESD' THEN 1 ELSE 0 END AS INTEGER) AS Out_of_Stock_Behavior
  FROM lines l
  JOIN item_supplier st ON st.item_id = l.variant_id AND st.supplier_id = l.fulfillment_vendor_id
  JOIN product_variant v ON v.variant_id = l.variant_id
  JOIN ordr_shipment_item sh ON sh.ordr_id = l.ordr_id AND sh.variant_id = l.variant_id
  LEFT JOIN item_supplier fs ON fs.item_id = l.variant_id AND fs.sort_priority = 1
  LEFT JOIN purchase_ordr_item po ON po.ordr_item_id = l.ordr_item_id AND po.purchase_ordr_item_status_id = 'COMPL'
),
hist AS (
  SELECT ordr_id, variant_id, OEM_Number, modified_date, modified_bs_user_id, display_status_id, vendor_id,
         fulfillment_vendor_id, FirstSort, purchase_ordr_date, create_date,
         CAST((5 * floor((CAST(create_date AS DATE) - DATE '1970-01-05') / 7)
               + least((((CAST(create_date AS DATE) - DATE '1970-01-05') % 7) + 7) % 7, 5))
            - (5 * floor((CAST(purchase_ordr_date AS DATE) - DATE '1970-01-05') / 7)
               + least((((CAST(purchase_ordr_date AS DATE) - DATE '1970-01-05') % 7) + 7) % 7, 5)) AS INTEGER) AS D2SH,
         in_stock_min, in_stock_max, out_of_stock_min, out_of_stock_max, Out_of_Stock_Behavior
  FROM hist0
)
,
metrics0 AS (
  SELECT variant_id, OEM_Number, FirstSort, display_status_id, modified_date, modified_bs_user_id,
         count(*) AS ordrs_per_variant,
         count(*) FILTER (WHERE vendor_id = fulfillment_vendor_id) AS OrdrOEM,
         count(*) FILTER (WHERE vendor_id <> fulfillment_vendor_id) AS OrdrWD,
         CAST(sum(D2SH) // count(D2SH) AS INTEGER) AS Avg_D2SH_All,
         CAST(sum(D2SH) FILTER (WHERE vendor_id = fulfillment_vendor_id)
              // count(D2SH) FILTER (WHERE vendor_id = fulfillment_vendor_id) AS INTEGER) AS Avg_D2SH_OEM,
         CAST(sum(D2SH) FILTER (WHERE vendor_id <> fulfillment_vendor_id)
              // count(D2SH) FILTER (WHERE vendor_id <> fulfillment_vendor_id) AS INTEGER) AS Avg_D2SH_WD,
         max(in_stock_min) AS in_stock_min, max(in_stock_max) AS in_stock_max,
         max(out_of_stock_min) AS out_of_stock_min, max(out_of_stock_max) AS out_of_stock_max,
         max(Out_of_Stock_Behavior) AS Out_of_Stock_Behavior
  FROM hist
  GROUP BY variant_id, OEM_Number, FirstSort, display_status_id, modified_date, modified_bs_user_id
),
metrics AS (
  SELECT variant_id, OEM_Number, FirstSort, display_status_id, modified_date, modified_bs_user_id,
         ordrs_per_variant, OrdrOEM, OrdrWD,
         CAST(CAST((20000 * OrdrOEM + ordrs_per_variant) // (2 * ordrs_per_variant) AS DECIMAL(18,0)) / 100 AS DECIMAL(7,2)) AS PercentOEM,
         CAST(CAST((20000 * OrdrWD + ordrs_per_variant) // (2 * ordrs_per_variant) AS DECIMAL(18,0)) / 100 AS DECIMAL(7,2)) AS PercentWD,
         Avg_D2SH_All, Avg_D2SH_OEM, Avg_D2SH_WD,
         in_stock_min, in_stock_max, out_of_stock_min, out_of_stock_max, Out_of_Stock_Behavior
  FROM metrics0
)
,
based AS (
  SELECT *,
         CAST(round(CASE WHEN PercentOEM >= 60 THEN Avg_D2SH_OEM
                         WHEN PercentWD >= 60 THEN Avg_D2SH_WD
                         ELSE Avg_D2SH_All END * 0.714, 0) AS INTEGER) AS base
  FROM metrics
  WHERE ordrs_per_variant >= 45
),
reco AS (
  SELECT variant_id, OEM_Number, FirstSort, display_status_id, modified_date, modified_bs_user_id, ordrs_per_variant,
         CAST(CASE WHEN FirstSort = 2356 THEN 0 WHEN variant_id = 3626620 THEN 80 WHEN OEM_Number = 1191 THEN 1
                   ELSE base - 0 END AS INTEGER) AS New_IS_Min,
         CAST(CASE WHEN FirstSort = 2356 THEN 0 WHEN variant_id = 3626620 THEN 80 WHEN OEM_Number = 1191 THEN 1
                   WHEN Out_of_Stock_Behavior = 1 THEN base ELSE base + 15 END AS INTEGER) AS New_OOS_Min
  FROM based
)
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
,
stacked AS (
  SELECT variant_id AS variantId, New_IS_Min AS newIsMin, New_OOS_Min AS NewOssMin FROM reco WHERE New_IS_Min IS NOT NULL
  UNION ALL SELECT * FROM third_party
  UNION ALL SELECT * FROM stale
  UNION ALL SELECT * FROM made_to_order
)
SELECT DISTINCT CAST(variantId AS BIGINT) AS variantId, CAST(newIsMin AS INTEGER) AS newIsMin,
       CAST(CASE WHEN NewOssMin < 0 THEN 0 ELSE NewOssMin END AS INTEGER) AS NewOssMin
FROM stacked
