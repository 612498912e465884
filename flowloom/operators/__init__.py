"""DataFrame operators: transformations that take and return DataFrames and write only intermediate results."""
