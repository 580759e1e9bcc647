"""Source feed ingestion and warehouse table storage."""
