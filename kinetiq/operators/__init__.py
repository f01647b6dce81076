"""DataFrame -> DataFrame operators: cleaning, keys, metrics, quality and reports."""
