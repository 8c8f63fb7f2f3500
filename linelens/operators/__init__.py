"""DataFrame-in, DataFrame-out jobs, grouped by record domain."""
