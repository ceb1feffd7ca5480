"""A speed dating study: how age and ratings relate to matches and decisions."""
