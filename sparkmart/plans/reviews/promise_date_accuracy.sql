-- Order lines shipped within the promised business days, per fulfilment vendor and order month.
WITH shipped AS (
  SELECT ordr_id, ordr_item_id, min(shipment_date) AS left_on FROM ordr_shipment_item
  WHERE shipment_date < TIMESTAMP '2024-07-01 00:00:00' GROUP BY 1, 2
),
j AS (
  SELECT l.fulfillment_vendor_id, l.sale_date, s.left_on, i.in_stock_max_days_until_shipment AS p1, i.out_of_stock_max_days_until_shipment AS p2,
    CAST(l.sale_date AS DATE) - DATE '1970-01-05' AS na,
    CAST(coalesce(s.left_on, TIMESTAMP '2024-07-01 00:00:00') AS DATE) - DATE '1970-01-05' AS nb
  FROM ordr_item l
  JOIN item_supplier i ON i.item_id = l.variant_id AND i.supplier_id = l.fulfillment_vendor_id
  LEFT JOIN shipped s ON s.ordr_id = l.ordr_id AND s.ordr_item_id = l.ordr_item_id
  WHERE l.sale_date < TIMESTAMP '2024-07-01 00:00:00' AND l.ordr_type_id = 'ordr' AND l.ordr_item_status_id NOT IN ('CNCL', 'AWAIT', 'APPR')
),
n AS (
  SELECT *, 5 * floor(nb / 7) + least(((nb % 7) + 7) % 7, 5) - 5 * floor(na / 7) - least(((na % 7) + 7) % 7, 5) AS days FROM j
),
c AS (
  SELECT CAST(fulfillment_vendor_id AS BIGINT) AS fulfillment_vendor_id, strftime(sale_date, '%Y-%m') AS year_month, count(*) AS order_lines,
    count(*) FILTER (days <= p1 AND left_on IS NOT NULL) AS k1, count(*) FILTER (days > p1) AS l1,
    count(*) FILTER (days <= p2 AND left_on IS NOT NULL) AS k2, count(*) FILTER (days > p2) AS l2
  FROM n GROUP BY 1, 2
)
SELECT fulfillment_vendor_id, year_month, order_lines, k1 AS in_stock_kept, l1 AS in_stock_late, k1 / nullif(k1 + l1, 0) AS in_stock_kept_share,
  k2 AS out_of_stock_kept, l2 AS out_of_stock_late, k2 / nullif(k2 + l2, 0) AS out_of_stock_kept_share
FROM c
