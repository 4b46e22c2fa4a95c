"""DataFrame-to-DataFrame operators: parsing, metrics, scoring, learning, series."""
