"""Seller ownership, entity resolution and price undercutting analysis."""
