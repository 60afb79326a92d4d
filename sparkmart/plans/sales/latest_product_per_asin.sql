-- Newest catalogue row per ASIN: NULL creation time is newest, ties to the larger variation id.
SELECT product_asin, item_variation_id, brand, product_type, category_level_1, product_corner_type,
       product_title_quantity, product_title, quantity, master_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY product_asin
                               ORDER BY (item_created_at IS NULL) DESC, item_created_at DESC, item_variation_id DESC) AS rn
  FROM dim_products
)
WHERE rn = 1
