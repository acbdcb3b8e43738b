"""Table schemas, source readers, extracts and warehouse storage."""
