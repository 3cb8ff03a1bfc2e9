"""DataFrame transformations. They take and return DataFrames and write no tables."""
