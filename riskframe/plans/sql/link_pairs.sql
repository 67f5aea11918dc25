SELECT entity_id, as_of, linked_id, n_shared::BIGINT AS n_shared, fast_15, fast_60 FROM pairs
