-- Type, row count and non-null and null counts of every column (NaN counts as null).
SELECT 'shop_days' AS table_name, 'shop_day_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count,
       count(shop_day_id) AS non_null_count, count(*) - count(shop_day_id) AS null_count FROM shop_days
UNION ALL
SELECT 'shop_days' AS table_name, 'Number_of_Customers_Per_Day' AS column_name, 'int' AS data_type, count(*) AS row_count,
       count(Number_of_Customers_Per_Day) AS non_null_count, count(*) - count(Number_of_Customers_Per_Day) AS null_count FROM shop_days
UNION ALL
SELECT 'shop_days' AS table_name, 'Average_Order_Value' AS column_name, 'double' AS data_type, count(*) AS row_count,
       count(CASE WHEN NOT isnan(Average_Order_Value) THEN Average_Order_Value END) AS non_null_count, count(*) - count(CASE WHEN NOT isnan(Average_Order_Value) THEN Average_Order_Value END) AS null_count FROM shop_days
UNION ALL
SELECT 'shop_days' AS table_name, 'Operating_Hours_Per_Day' AS column_name, 'int' AS data_type, count(*) AS row_count,
       count(Operating_Hours_Per_Day) AS non_null_count, count(*) - count(Operating_Hours_Per_Day) AS null_count FROM shop_days
UNION ALL
SELECT 'shop_days' AS table_name, 'Number_of_Employees' AS column_name, 'int' AS data_type, count(*) AS row_count,
       count(Number_of_Employees) AS non_null_count, count(*) - count(Number_of_Employees) AS null_count FROM shop_days
UNION ALL
SELECT 'shop_days' AS table_name, 'Marketing_Spend_Per_Day' AS column_name, 'double' AS data_type, count(*) AS row_count,
       count(CASE WHEN NOT isnan(Marketing_Spend_Per_Day) THEN Marketing_Spend_Per_Day END) AS non_null_count, count(*) - count(CASE WHEN NOT isnan(Marketing_Spend_Per_Day) THEN Marketing_Spend_Per_Day END) AS null_count FROM shop_days
UNION ALL
SELECT 'shop_days' AS table_name, 'Location_Foot_Traffic' AS column_name, 'int' AS data_type, count(*) AS row_count,
       count(Location_Foot_Traffic) AS non_null_count, count(*) - count(Location_Foot_Traffic) AS null_count FROM shop_days
UNION ALL
SELECT 'shop_days' AS table_name, 'Daily_Revenue' AS column_name, 'double' AS data_type, count(*) AS row_count,
       count(CASE WHEN NOT isnan(Daily_Revenue) THEN Daily_Revenue END) AS non_null_count, count(*) - count(CASE WHEN NOT isnan(Daily_Revenue) THEN Daily_Revenue END) AS null_count FROM shop_days
UNION ALL
SELECT 'housing_blocks' AS table_name, 'block_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count,
       count(block_id) AS non_null_count, count(*) - count(block_id) AS null_count FROM housing_blocks
UNION ALL
SELECT 'housing_blocks' AS table_name, 'longitude' AS column_name, 'double' AS data_type, count(*) AS row_count,
       count(CASE WHEN NOT isnan(longitude) THEN longitude END) AS non_null_count, count(*) - count(CASE WHEN NOT isnan(longitude) THEN longitude END) AS null_count FROM housing_blocks
UNION ALL
SELECT 'housing_blocks' AS table_name, 'latitude' AS column_name, 'double' AS data_type, count(*) AS row_count,
       count(CASE WHEN NOT isnan(latitude) THEN latitude END) AS non_null_count, count(*) - count(CASE WHEN NOT isnan(latitude) THEN latitude END) AS null_count FROM housing_blocks
UNION ALL
SELECT 'housing_blocks' AS table_name, 'housing_median_age' AS column_name, 'double' AS data_type, count(*) AS row_count,
       count(CASE WHEN NOT isnan(housing_median_age) THEN housing_median_age END) AS non_null_count, count(*) - count(CASE WHEN NOT isnan(housing_median_age) THEN housing_median_age END) AS null_count FROM housing_blocks
UNION ALL
SELECT 'housing_blocks' AS table_name, 'total_rooms' AS column_name, 'double' AS data_type, count(*) AS row_count,
       count(CASE WHEN NOT isnan(total_rooms) THEN total_rooms END) AS non_null_count, count(*) - count(CASE WHEN NOT isnan(total_rooms) THEN total_rooms END) AS null_count FROM housing_blocks
UNION ALL
SELECT 'housing_blocks' AS table_name, 'total_bedrooms' AS column_name, 'double' AS data_type, count(*) AS row_count,
       count(CASE WHEN NOT isnan(total_bedrooms) THEN total_bedrooms END) AS non_null_count, count(*) - count(CASE WHEN NOT isnan(total_bedrooms) THEN total_bedrooms END) AS null_count FROM housing_blocks
UNION ALL
SELECT 'housing_blocks' AS table_name, 'population' AS column_name, 'double' AS data_type, count(*) AS row_count,
       count(CASE WHEN NOT isnan(population) THEN population END) AS non_null_count, count(*) - count(CASE WHEN NOT isnan(population) THEN population END) AS null_count FROM housing_blocks
UNION ALL
SELECT 'housing_blocks' AS table_name, 'households' AS column_name, 'double' AS data_type, count(*) AS row_count,
       count(CASE WHEN NOT isnan(households) THEN households END) AS non_null_count, count(*) - count(CASE WHEN NOT isnan(households) THEN households END) AS null_count FROM housing_blocks
UNION ALL
SELECT 'housing_blocks' AS table_name, 'median_income' AS column_name, 'double' AS data_type, count(*) AS row_count,
       count(CASE WHEN NOT isnan(median_income) THEN median_income END) AS non_null_count, count(*) - count(CASE WHEN NOT isnan(median_income) THEN median_income END) AS null_count FROM housing_blocks
UNION ALL
SELECT 'housing_blocks' AS table_name, 'median_house_value' AS column_name, 'double' AS data_type, count(*) AS row_count,
       count(CASE WHEN NOT isnan(median_house_value) THEN median_house_value END) AS non_null_count, count(*) - count(CASE WHEN NOT isnan(median_house_value) THEN median_house_value END) AS null_count FROM housing_blocks
UNION ALL
SELECT 'housing_blocks' AS table_name, 'ocean_proximity' AS column_name, 'string' AS data_type, count(*) AS row_count,
       count(ocean_proximity) AS non_null_count, count(*) - count(ocean_proximity) AS null_count FROM housing_blocks
