"""Schema definitions, table readers and output directories."""
