-- Latest version per supplier.
SELECT supplier_id, supplier_name, category, country, timezone('UTC', ingested_at) AS ingested_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY supplier_id
        ORDER BY ingested_at DESC, supplier_name DESC NULLS LAST, category DESC NULLS LAST,
                 country DESC NULLS LAST) AS rn
    FROM raw_suppliers)
WHERE rn = 1
