-- Distinct parent ASIN, child ASIN, brand and merchant of the catalogue.
SELECT DISTINCT parent_asin, product_asin AS child_asin, brand, merchant_customer_id FROM dim_products
