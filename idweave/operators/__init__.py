"""Table-level operators: links, graph and profile building blocks."""
