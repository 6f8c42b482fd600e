"""DataFrame operators: bars, window indicators, recursive indicators, pivots, contract
queries, order searches and signals. Each takes DataFrames and parameters and returns a
lazy DataFrame."""
