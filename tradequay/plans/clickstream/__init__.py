"""Web and app analytics events: landing, flattening, sessions, funnels and identities."""
