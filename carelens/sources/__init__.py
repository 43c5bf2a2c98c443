"""Table schemas, readers and storage."""
