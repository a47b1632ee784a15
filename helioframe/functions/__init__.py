"""Column expressions: hashing, time parsing, keys, levels and flare classes."""
