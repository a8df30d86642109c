"""Table operators built from DataFrame primitives: keyed merges, upserts,
dense surrogate keys, constraint checks and streaming-friendly sketches."""
