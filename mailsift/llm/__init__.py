"""Corpus preparation for language model training: filtering, deduplication and tokenization.

The operators share these conventions:

- They read only their documented input columns, so extra columns never cause name collisions, and
  they return new rows keyed by `doc_id` (or `vec_id`).
- Null text is treated as empty. Rows with a null id cannot be identified and are dropped.
- Rows that share an id are assumed to be duplicates and get the same result.
- Texts are never truncated, and an empty input produces an empty result.
- Intermediate results are written to `spark.checkpoint.dir`, so they survive executor loss.
"""
