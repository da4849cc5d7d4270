"""DataFrame-to-DataFrame operators: profiling, ordering, features, splits, quality, models."""
