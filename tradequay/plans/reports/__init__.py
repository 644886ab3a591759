"""Business reports built on the fact tables and marts."""
