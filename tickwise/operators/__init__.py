"""DataFrame-to-DataFrame operators: bars, indicators, datasets, models, drift, quality."""
