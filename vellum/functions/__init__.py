"""Column expressions: validation, parsing, ratios, UTC time helpers, text folding and caller-supplied Python functions."""
