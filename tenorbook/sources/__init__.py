"""Readers and writers for loan book tables, the legacy CSV export, job outputs and external databases."""
