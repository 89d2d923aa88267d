"""Readers: landed feed pages, lookups, stored tables, SQL and live feeds."""
