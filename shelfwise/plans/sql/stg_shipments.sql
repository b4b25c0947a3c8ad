-- Latest version per shipment, typed, with signed delay, late flag and status.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY shipment_id
        ORDER BY ingested_at DESC, warehouse_id DESC NULLS LAST, store_id DESC NULLS LAST,
                 product_id DESC NULLS LAST, quantity_shipped DESC NULLS LAST, shipment_date DESC NULLS LAST,
                 expected_delivery_date DESC NULLS LAST, actual_delivery_date DESC NULLS LAST,
                 carrier DESC NULLS LAST) AS rn
    FROM raw_shipments
), typed AS (
    SELECT shipment_id, warehouse_id, store_id, product_id,
           CAST(quantity_shipped AS INTEGER) AS quantity_shipped,
           CAST(CAST(shipment_date AS TIMESTAMP) AS DATE) AS shipment_date,
           CAST(CAST(expected_delivery_date AS TIMESTAMP) AS DATE) AS expected_delivery_date,
           CAST(CAST(actual_delivery_date AS TIMESTAMP) AS DATE) AS actual_delivery_date,
           carrier, timezone('UTC', ingested_at) AS ingested_at
    FROM ranked WHERE rn = 1
), delayed AS (
    SELECT *, CAST(actual_delivery_date - expected_delivery_date AS INTEGER) AS delivery_delay_days FROM typed
)
SELECT shipment_id, warehouse_id, store_id, product_id, quantity_shipped, shipment_date,
       expected_delivery_date, actual_delivery_date, carrier, delivery_delay_days,
       coalesce(delivery_delay_days > 0, false) AS is_late_delivery,
       CASE WHEN delivery_delay_days < 0 THEN 'early'
            WHEN delivery_delay_days = 0 THEN 'on_time'
            WHEN delivery_delay_days IN (1, 2) THEN 'slightly_late'
            ELSE 'significantly_late' END AS delivery_status,
       ingested_at
FROM delayed
