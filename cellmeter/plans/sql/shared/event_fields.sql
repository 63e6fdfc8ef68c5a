event_id, msisdn, event_type, event_subtype, duration_seconds, data_mb, amount, region, cell_tower_id, timestamp
