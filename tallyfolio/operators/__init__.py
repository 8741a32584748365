"""DataFrame transformations from raw rows to the star schema and the daily valuation."""
