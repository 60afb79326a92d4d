-- Weekly business days from purchase order to shipment per fulfilment source, all orders.
WITH po AS (
  SELECT DISTINCT purchase_ordr_id, ordr_id, purchase_ordr_date, purchase_ordr_status_id
  FROM purchase_ordr_item
  WHERE purchase_ordr_status_id IN ('COMPL', 'SHIPD')
),
j AS (
  SELECT l.fulfillment_vendor_id AS fv, v.vendor_id AS pv, s.shipment_date,
         CAST(p.purchase_ordr_date AS DATE) - DATE '1970-01-05' AS na,
         CAST(s.shipment_date AS DATE) - DATE '1970-01-05' AS nb
  FROM ordr_item l
  JOIN ordr_shipment_item s ON s.ordr_id = l.ordr_id AND s.ordr_item_id = l.ordr_item_id
  JOIN po p ON p.ordr_id = l.ordr_id
  JOIN product_variant v ON v.variant_id = l.variant_id
),
d AS (
  SELECT fv, pv, CAST(date_trunc('week', shipment_date) AS DATE) AS week_start,
         CAST((5 * floor(nb / 7) + least(((nb % 7) + 7) % 7, 5))
            - (5 * floor(na / 7) + least(((na % 7) + 7) % 7, 5)) AS INTEGER) AS days
  FROM j
),
tagged AS (
  SELECT week_start, 'OEM' AS source, days FROM d WHERE fv = pv AND days IS NOT NULL
  UNION ALL
  SELECT week_start, 'WD' AS source, days FROM d WHERE fv <> pv AND fv <> 2356 AND days IS NOT NULL
  UNION ALL
  SELECT week_start, '3PL' AS source, days FROM d WHERE fv = 2356 AND days IS NOT NULL
)
SELECT week_start, source, COUNT(*) AS shipped_lines, AVG(days) AS avg_business_days,
       CAST(trunc(SUM(days) * 1.0 / COUNT(days)) AS INTEGER) AS truncated_avg_business_days,
       MIN(days) AS min_business_days, MAX(days) AS max_business_days
FROM tagged
GROUP BY week_start, source
