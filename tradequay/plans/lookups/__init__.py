"""Small dimension tables built from lookup sources: countries, exchange rates, warehouses, routes and settings."""
