"""DataFrame operators: transforms, aggregation, deduplication, ranking, sessions, joins, MinHash, components and bias fitting."""
