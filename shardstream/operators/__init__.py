"""DataFrame operators: unpack, classify, positions, routing, lineage and progress."""
