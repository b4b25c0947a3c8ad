-- Daily transactions, units, gross and net revenue per store over the staged sales.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY ingested_at DESC, sale_amount DESC NULLS LAST, store_id DESC NULLS LAST,
                 product_id DESC NULLS LAST, quantity_sold DESC NULLS LAST, unit_price DESC NULLS LAST,
                 discount_pct DESC NULLS LAST, transaction_timestamp DESC NULLS LAST) AS rn
    FROM raw_sales
), typed AS (
    SELECT store_id, CAST(transaction_timestamp AS DATE) AS sale_date, quantity_sold,
           CAST(ROUND(CAST(CAST(sale_amount AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(10, 2)) AS sale_amount,
           CAST(ROUND(CAST(CAST(discount_pct AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(5, 2)) AS discount_pct
    FROM ranked WHERE rn = 1
)
SELECT store_id, sale_date, count(*) AS transactions, CAST(sum(quantity_sold) AS BIGINT) AS units,
       CAST(sum(sale_amount) AS DECIMAL(20, 2)) AS revenue,
       CAST(sum(ROUND(sale_amount * (1 - discount_pct * 0.01), 2)) AS DECIMAL(26, 2)) AS net_revenue
FROM typed GROUP BY store_id, sale_date
