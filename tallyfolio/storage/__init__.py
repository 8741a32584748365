"""The storage layer. Results are persisted as immutable, write-once Parquet directories."""
