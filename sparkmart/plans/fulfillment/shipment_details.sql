-- Shipped lines of orders dated after as_of - 30 days, once per COMPL/SHIPD purchase order.
WITH lines AS (
  SELECT ordr_id, ordr_item_id, variant_id, fulfillment_vendor_id
  FROM ordr_item
  WHERE sale_date > TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 30 DAY
),
po AS (
  SELECT DISTINCT purchase_ordr_id, ordr_id, purchase_ordr_date, purchase_ordr_status_id
  FROM purchase_ordr_item
  WHERE purchase_ordr_status_id IN ('COMPL', 'SHIPD')
),
j AS (
  SELECT l.variant_id, l.fulfillment_vendor_id, v.vendor_id AS product_vendor_id, v.brand_id,
         p.purchase_ordr_date, s.shipment_date,
         CAST(p.purchase_ordr_date AS DATE) - DATE '1970-01-05' AS na,
         CAST(s.shipment_date AS DATE) - DATE '1970-01-05' AS nb
  FROM lines l
  JOIN ordr_shipment_item s ON s.ordr_id = l.ordr_id AND s.ordr_item_id = l.ordr_item_id
  JOIN po p ON p.ordr_id = l.ordr_id
  JOIN product_variant v ON v.variant_id = l.variant_id
)
SELECT variant_id, fulfillment_vendor_id, product_vendor_id, brand_id, purchase_ordr_date, shipment_date,
       CAST((5 * floor(nb / 7) + least(((nb % 7) + 7) % 7, 5))
          - (5 * floor(na / 7) + least(((na % 7) + 7) % 7, 5)) AS INTEGER) AS business_days_to_ship
FROM j
