WITH records AS (
    SELECT DISTINCT change_id, origin.db_name, origin.table_name,
        MAP {'r': 'read', 'c': 'insert', 'u': 'update', 'd': 'delete', 't': 'truncate'}[op] AS change_type,
        CASE WHEN after_image IS NULL THEN '{}'::JSON ELSE to_json(
            struct_update(after_image, weight_kg := if(isfinite(after_image.weight_kg), after_image.weight_kg, NULL))
        ) END AS doc
    FROM parcel_changes
)
SELECT change_id, db_name, table_name, change_type, doc::VARCHAR AS data, len(json_keys(doc))::INT AS data_members,
    len([kind FOR kind IN json_type(doc, '$.*') IF kind = 'NULL'])::INT AS null_members
FROM records WHERE db_name IS NOT NULL AND table_name IS NOT NULL AND change_type IS NOT NULL
