SELECT check_id, source_id, action, model_file_id FROM replayed_checks
