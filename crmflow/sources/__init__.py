"""Readers for the shop extracts and the sync tables, with declared schemas."""

from crmflow.sources.schemas import SCHEMAS
from crmflow.sources.tables import ShopTables, read_table

__all__ = ["SCHEMAS", "ShopTables", "read_table"]
