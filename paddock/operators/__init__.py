"""Table operators: keyed upserts and merges on Parquet, batch checks, ranks and sequences."""
