"""DataFrame operators: each takes and returns DataFrames and adds no actions of its own
unless its docstring says so."""
