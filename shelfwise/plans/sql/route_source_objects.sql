-- Classification of each listed object as an input to land or a skipped object.
WITH parts AS (
    SELECT object_key,
           CASE WHEN regexp_extract(object_key, '^raw/([^/]+)/', 1)
                     IN ('products', 'suppliers', 'warehouses', 'inventory', 'shipments')
                THEN regexp_extract(object_key, '^raw/([^/]+)/', 1) END AS entity,
           CASE WHEN object_key LIKE '%/' THEN NULL
                WHEN object_key LIKE '%.csv' THEN 'csv'
                WHEN object_key LIKE '%.json' THEN 'json' END AS format
    FROM source_objects
)
SELECT object_key, entity, format,
       CASE WHEN entity IS NOT NULL AND format IS NOT NULL
            THEN substr(object_key, length('raw/' || entity || '/') + 1) END AS input_name,
       CASE WHEN entity IS NOT NULL AND format IS NOT NULL THEN 'land' ELSE 'skip' END AS action
FROM parts
