"""DataFrame transformations for data preparation."""
