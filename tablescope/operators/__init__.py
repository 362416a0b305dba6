"""DataFrame operators: projections, row numbering, statistics, clustering, neighbours, graphs."""
