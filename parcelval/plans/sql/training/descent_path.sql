WITH RECURSIVE path AS (
    SELECT -1 AS epoch, 3e-3 AS learning_rate, [0, 0, 0, 0, 0, -1]::DOUBLE[] AS w, *
    FROM split_products
    UNION ALL
    SELECT * REPLACE (epoch + 1 AS epoch, $next_weights AS w) FROM path WHERE epoch < 2999)
SELECT epoch, w, $split_losses FROM path WHERE epoch >= 0
