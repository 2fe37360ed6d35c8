"""DataFrame operators: cleaning, keys, Type 2 dimensions, facts, marts,
views and checks.  Each takes and returns DataFrames."""
