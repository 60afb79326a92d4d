-- Distinct shipped order lines of the 45 days before as_of with supplier settings.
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
SELECT * FROM hist
