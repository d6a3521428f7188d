"""Reading and writing tables, JSON-lines files and landed batches."""
