"""Starloom: a PySpark sales warehouse that turns CRM and ERP extracts into a star schema."""

__version__ = "0.1.0"
