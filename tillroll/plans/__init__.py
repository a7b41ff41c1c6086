"""Warehouse models, KPIs, measures, quality checks, audits and sales analytics as DataFrame functions."""
