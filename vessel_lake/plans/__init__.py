"""Table-level plans: layers, gold model, checks, traffic, tracks, fleet and the refresh."""
