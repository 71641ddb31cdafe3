"""DataFrame-to-DataFrame operators: cleaning, splitting, profiling, effects, matrix and factors."""
