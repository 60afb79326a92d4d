-- Side of every row: test when the first 32 bits of md5('42:<table>:<id>') mod 10000 fall below
-- the test share (2000 of 10000 for shop days, 3000 for housing blocks).
SELECT 'shop_days' AS table_name, shop_day_id AS row_id,
       CASE WHEN ('0x' || substr(md5('42:shop_days:' || CAST(shop_day_id AS VARCHAR)), 1, 8))::BIGINT % 10000 < 2000
            THEN 'test' ELSE 'train' END AS side
FROM shop_days
UNION ALL
SELECT 'housing_blocks', block_id,
       CASE WHEN ('0x' || substr(md5('42:housing_blocks:' || CAST(block_id AS VARCHAR)), 1, 8))::BIGINT % 10000 < 3000
            THEN 'test' ELSE 'train' END
FROM housing_blocks
