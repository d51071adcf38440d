-- One step. "w" ends in the label's fixed weight -1, so that a dot product with it is a residual.
list_transform(w, lambda weight, i: CASE
    WHEN i = len(w) THEN weight
    ELSE weight - learning_rate * 2 * list_dot_product(products[i], w) END)
