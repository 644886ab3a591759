"""Audits for join key integrity, fee conservation and order payment reconciliation."""
