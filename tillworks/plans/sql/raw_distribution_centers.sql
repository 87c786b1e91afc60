SELECT * FROM src_distribution_centers
