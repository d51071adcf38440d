WITH stepped AS (
    SELECT trial_id, (
        SELECT [w_intercept - learning_rate * 2 * avg(residual * bias),
                w_area - learning_rate * 2 * avg(residual * z_area),
                w_frontage - learning_rate * 2 * avg(residual * z_frontage),
                w_road - learning_rate * 2 * avg(residual * z_road),
                w_district - learning_rate * 2 * avg(residual * z_district)]
        FROM (SELECT *, $trial_residual AS residual FROM standardize WHERE NOT is_test)) AS w
    FROM descent_trials)
SELECT trial_id, $reported_weights FROM stepped
