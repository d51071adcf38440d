(w_intercept + w_area * z_area + w_frontage * z_frontage + w_road * z_road
    + w_district * z_district - z_label)
