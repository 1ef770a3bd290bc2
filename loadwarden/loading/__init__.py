"""Full loads, mirrors and merges. A failed load leaves the target table unchanged."""

from loadwarden.loading.full_loads import add_primary_key, full_load, load_by_position
from loadwarden.loading.loaders import ensure_loader, run_loader, set_up_load
from loadwarden.loading.nightly import refresh_warehouse

__all__ = [
    "add_primary_key",
    "ensure_loader",
    "full_load",
    "load_by_position",
    "refresh_warehouse",
    "run_loader",
    "set_up_load",
]
