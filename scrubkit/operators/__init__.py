"""Table operators: profiling, format correction, exact and fuzzy duplicates, evaluation."""
