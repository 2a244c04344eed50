"""Table-level operators of the indexing jobs, each a DataFrame -> DataFrame function."""
