"""Output storage: Parquet tables, the review CSV folder and the text archive."""
