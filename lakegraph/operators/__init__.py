"""DataFrame-in, DataFrame-out operators: relational helpers, graph, traversal,
algorithms, documents, search and enrichment."""
