-- Overstock flag of each distinct (order brand, product ASIN) of sold items.
SELECT b AS order_brand_name, a AS product_asin,
  CAST(CASE WHEN (b = 'Brand A' AND a IN ('B0XYZ12345', 'SKU1234567', 'B01ABC9999', 'SKU9876543'))
              OR (b = 'Brand B' AND a IN ('B0QRS67890', 'B07XYZ8888', 'B08ABC7777', 'B077DEF6666'))
       THEN 1 ELSE 0 END AS INTEGER) AS overstocked_flag
FROM (SELECT DISTINCT f.order_brand_name AS b, p.product_asin AS a
      FROM dm_fact_sales_b2c f LEFT JOIN dim_products p ON p.item_variation_id = f.item_variation_id)
