"""DataFrame-to-DataFrame steps: preparation, profiling, validation, features, models."""
