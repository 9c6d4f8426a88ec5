"""DataFrame-to-DataFrame operators: normalize, clean, enrich, bucket statistics,
top-k, calendar grids and exact quantiles."""
