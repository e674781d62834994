"""DataFrame -> DataFrame building blocks over a panel keyed by series."""
