"""DataFrame operators: latest rows, projections, dimension upserts, fact aggregation."""
