SELECT trial_id,
       (SELECT avg($trial_residual ** 2) FROM standardize WHERE NOT is_test) AS train_loss,
       (SELECT avg($trial_residual ** 2) FROM standardize WHERE is_test) AS test_loss
FROM descent_trials
