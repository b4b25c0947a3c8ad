-- Delivery record per carrier value as stored, over the staged shipments.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY shipment_id
        ORDER BY ingested_at DESC, warehouse_id DESC NULLS LAST, store_id DESC NULLS LAST,
                 product_id DESC NULLS LAST, quantity_shipped DESC NULLS LAST, shipment_date DESC NULLS LAST,
                 expected_delivery_date DESC NULLS LAST, actual_delivery_date DESC NULLS LAST,
                 carrier DESC NULLS LAST) AS rn
    FROM raw_shipments
), delayed AS (
    SELECT carrier,
           CAST(CAST(CAST(actual_delivery_date AS TIMESTAMP) AS DATE)
                - CAST(CAST(expected_delivery_date AS TIMESTAMP) AS DATE) AS INTEGER) AS delay
    FROM ranked WHERE rn = 1
)
SELECT carrier, count(*) AS shipments, count(delay) AS delivered,
       count(*) FILTER (WHERE delay > 0) AS late,
       CAST(ROUND(CAST(count(*) FILTER (WHERE delay > 0) AS DECIMAL(20, 0))
                  / NULLIF(count(delay), 0), 4) AS DECIMAL(10, 4)) AS late_rate,
       CAST(ROUND(CAST(sum(delay) AS DECIMAL(20, 0)) / NULLIF(count(delay), 0), 2) AS DECIMAL(10, 2))
           AS avg_delay_days,
       count(*) FILTER (WHERE delay IS NULL OR delay > 2) AS significantly_late
FROM delayed GROUP BY carrier
