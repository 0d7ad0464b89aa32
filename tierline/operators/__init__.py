"""Generic DataFrame operators: keyed merges, quality rules, sketches and history."""
