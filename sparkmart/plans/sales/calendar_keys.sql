-- Calendar keys of every distinct non-null sales date.
SELECT d AS order_purchased_on,
       strftime(d, '%Y') AS year,
       strftime(d, '%m') AS month,
       strftime(d, '%Y-%m') AS year_month,
       CAST(quarter(d) AS INTEGER) AS quarter,
       strftime(d - CAST(isodow(d) - 1 AS INTEGER), '%Y-%m-%d') AS week_ISO,
       CAST(weekofyear(d) AS INTEGER) AS week_number
FROM (SELECT DISTINCT order_purchased_on AS d FROM dm_fact_sales_b2c WHERE order_purchased_on IS NOT NULL)
