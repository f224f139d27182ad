"""DataFrame operators: each takes and returns DataFrames, with no driver-side data loops."""
