"""Column-level helpers: text normalisation, name parsing, numeric scores."""
