-- Every warehouse row projected, repeats kept.
SELECT warehouse_id, city, state, timezone('UTC', ingested_at) AS ingested_at FROM raw_warehouses
