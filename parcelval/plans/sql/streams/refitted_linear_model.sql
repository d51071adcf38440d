SELECT *, (SELECT train_count FROM dataset_summary) AS train_count FROM linear_fit
