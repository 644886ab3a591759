"""Parcel facts and the allocation of parcel fees and weight to order lines."""
