-- Latest version per transaction, typed, with calendar parts and net amount.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY ingested_at DESC, sale_amount DESC NULLS LAST, store_id DESC NULLS LAST,
                 product_id DESC NULLS LAST, quantity_sold DESC NULLS LAST, unit_price DESC NULLS LAST,
                 discount_pct DESC NULLS LAST, transaction_timestamp DESC NULLS LAST) AS rn
    FROM raw_sales
), typed AS (
    SELECT transaction_id, store_id, product_id,
           CAST(quantity_sold AS INTEGER) AS quantity_sold,
           CAST(ROUND(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(10, 2)) AS unit_price,
           CAST(ROUND(CAST(CAST(discount_pct AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(5, 2)) AS discount_pct,
           CAST(ROUND(CAST(CAST(sale_amount AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(10, 2)) AS sale_amount,
           transaction_timestamp,
           timezone('UTC', ingested_at) AS ingested_at
    FROM ranked WHERE rn = 1
)
SELECT transaction_id, store_id, product_id, quantity_sold, unit_price, discount_pct, sale_amount,
       transaction_timestamp,
       CAST(transaction_timestamp AS DATE) AS sale_date,
       CAST(year(transaction_timestamp) AS INTEGER) AS sale_year,
       CAST(month(transaction_timestamp) AS INTEGER) AS sale_month,
       CAST(dayofweek(transaction_timestamp) AS INTEGER) AS sale_day_of_week,
       CAST(ROUND(sale_amount * (1 - discount_pct * 0.01), 2) AS DECIMAL(16, 2)) AS net_sale_amount,
       ingested_at
FROM typed
