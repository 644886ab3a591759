"""Models that train on historical parcels and order lines and score newer ones."""
