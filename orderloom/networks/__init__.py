"""Graph analytics: product co-purchase networks and buyer record linkage."""
