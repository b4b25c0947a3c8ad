-- One audit row per loaded input and load time.
SELECT 'raw_suppliers' AS table_name, source_file, timezone('UTC', ingested_at) AS load_time, count(*) AS record_count, 5 AS no_of_columns FROM raw_suppliers GROUP BY ALL
UNION ALL SELECT 'raw_warehouses', source_file, timezone('UTC', ingested_at), count(*), 4 FROM raw_warehouses GROUP BY ALL
UNION ALL SELECT 'raw_stores', source_file, timezone('UTC', ingested_at), count(*), 7 FROM raw_stores GROUP BY ALL
UNION ALL SELECT 'raw_products', source_file, timezone('UTC', ingested_at), count(*), 7 FROM raw_products GROUP BY ALL
UNION ALL SELECT 'raw_inventory', source_file, timezone('UTC', ingested_at), count(*), 6 FROM raw_inventory GROUP BY ALL
UNION ALL SELECT 'raw_shipments', source_file, timezone('UTC', ingested_at), count(*), 10 FROM raw_shipments GROUP BY ALL
UNION ALL SELECT 'raw_sales', source_file, timezone('UTC', ingested_at), count(*), 9 FROM raw_sales GROUP BY ALL
