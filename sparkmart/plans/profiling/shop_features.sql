-- Shop days with labour cost, profit and conversion rate.
SELECT *,
       CAST(80 * Number_of_Employees AS INTEGER) AS Labor_Spend_Per_Day,
       Daily_Revenue - 80 * Number_of_Employees - Marketing_Spend_Per_Day AS Profit_Per_Day,
       CASE WHEN Operating_Hours_Per_Day * Location_Foot_Traffic = 0 THEN NULL
            ELSE Number_of_Customers_Per_Day / (Operating_Hours_Per_Day * Location_Foot_Traffic) END AS Conversion_Rate
FROM shop_days
