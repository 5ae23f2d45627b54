"""Jobs that prepare text for training language models: tokenizing, cleaning, deduplicating, sharding, packing."""
