"""Readers for landed tables and the library's own persisted tables."""
