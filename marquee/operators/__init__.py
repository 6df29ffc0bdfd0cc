"""DataFrame transformations for statistics, data quality, splits, similarity and serving."""
