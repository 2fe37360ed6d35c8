"""Training-corpus operators: text packing, token files, deduplication,
fingerprints, sharding, quality, secrets, vector search and mixing."""
