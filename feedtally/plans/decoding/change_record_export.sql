SELECT message_id, db_name, table_name, change_type, coalesce(len(json_keys(new_row)), 0)::INT AS data_members,
    json_object('database', db_name, 'table', table_name, 'type', change_type, 'data', coalesce(new_row, '{}'::JSON))
        ::VARCHAR AS record_json
FROM feed_events
