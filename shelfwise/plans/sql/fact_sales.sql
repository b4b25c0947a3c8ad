-- Sales fact: the staged transaction with its measures and load time.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY ingested_at DESC, sale_amount DESC NULLS LAST, store_id DESC NULLS LAST,
                 product_id DESC NULLS LAST, quantity_sold DESC NULLS LAST, unit_price DESC NULLS LAST,
                 discount_pct DESC NULLS LAST, transaction_timestamp DESC NULLS LAST) AS rn
    FROM raw_sales
)
SELECT transaction_id, CAST(transaction_timestamp AS DATE) AS sale_date, transaction_timestamp,
       store_id, product_id, CAST(quantity_sold AS INTEGER) AS quantity_sold,
       CAST(ROUND(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(10, 2)) AS unit_price,
       CAST(ROUND(CAST(CAST(discount_pct AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(5, 2)) AS discount_pct,
       CAST(ROUND(CAST(CAST(sale_amount AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(10, 2)) AS sale_amount,
       timezone('UTC', ingested_at) AS loaded_at
FROM ranked WHERE rn = 1
