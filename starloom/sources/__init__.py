"""Feed and extract readers, and table storage."""
