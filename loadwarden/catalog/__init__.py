"""Inventories, data dictionaries and audits over the combined catalogs of multiple databases."""

from loadwarden.catalog.snapshot import CatalogSnapshot

__all__ = ["CatalogSnapshot"]
