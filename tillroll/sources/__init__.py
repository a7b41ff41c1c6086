"""Readers for landed tables, incoming workbooks and CSV exports."""

from tillroll.sources.landed import LANDED_COLUMNS, BUSINESS_COLUMNS, current_raw_lines, read_table

__all__ = ["BUSINESS_COLUMNS", "LANDED_COLUMNS", "current_raw_lines", "read_table"]
