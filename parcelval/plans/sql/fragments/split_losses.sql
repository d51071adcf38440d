list_dot_product(w, list_transform(products, lambda line: list_dot_product(line, w))) AS train_loss,
list_dot_product(w, list_transform(test_products, lambda line: list_dot_product(line, w)))
    AS test_loss
