"""DataFrame operators: replay intervals, mart builders, reports, quotas and search."""
