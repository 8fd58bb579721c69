"""DataFrame transformations. None modify stored tables; some write intermediate results to scratch storage."""
