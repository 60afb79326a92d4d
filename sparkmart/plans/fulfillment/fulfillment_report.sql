-- Weekly report: per variant, shipments and business days by source, ordered by variant.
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
  SELECT l.variant_id, l.fulfillment_vendor_id AS fv, v.vendor_id AS pv, v.brand_id,
         p.purchase_ordr_date, s.shipment_date,
         CAST(p.purchase_ordr_date AS DATE) - DATE '1970-01-05' AS na,
         CAST(s.shipment_date AS DATE) - DATE '1970-01-05' AS nb
  FROM lines l
  JOIN ordr_shipment_item s ON s.ordr_id = l.ordr_id AND s.ordr_item_id = l.ordr_item_id
  JOIN po p ON p.ordr_id = l.ordr_id
  JOIN product_variant v ON v.variant_id = l.variant_id
),
d AS (
  SELECT *, CAST((5 * floor(nb / 7) + least(((nb % 7) + 7) % 7, 5))
               - (5 * floor(na / 7) + least(((na % 7) + 7) % 7, 5)) AS INTEGER) AS bd,
         (fv = pv) AS is_oem, (fv <> pv AND fv <> 2356) AS is_wd, (fv = 2356) AS is_3pl
  FROM j
)
SELECT DISTINCT variant_id,
       count(DISTINCT (fv, purchase_ordr_date, shipment_date)) AS number_of_shipments,
       count(*) FILTER (WHERE is_oem) AS OrdrOEM,
       count(*) FILTER (WHERE is_wd) AS OrdrWD,
       count(*) FILTER (WHERE is_3pl) AS Ordr3PL,
       CAST(sum(bd) FILTER (WHERE is_oem) // count(bd) FILTER (WHERE is_oem) AS INTEGER) AS OEM_total_D2SH,
       CAST(sum(bd) FILTER (WHERE is_wd) // count(bd) FILTER (WHERE is_wd) AS INTEGER) AS WD_total_D2SH,
       CAST(sum(bd) FILTER (WHERE is_3pl) // count(bd) FILTER (WHERE is_3pl) AS INTEGER) AS "3PL_total_D2SH"
FROM d
GROUP BY variant_id, brand_id
ORDER BY variant_id
