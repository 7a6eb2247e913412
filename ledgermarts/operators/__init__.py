"""Relational building blocks: as-of rate joins, mask joins, measures and graph passes."""
