"""DataFrame operators: selection rules, skew-safe joins, catalog, counts, sampling, features, evaluation, models."""
