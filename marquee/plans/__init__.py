"""Query plan helpers shared by the operators: skew-safe joins, ranking, totals and lineage truncation."""
