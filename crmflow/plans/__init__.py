"""Composed jobs over the shop and sync tables."""
