"""Readers of the raw tables, workbook discovery rules and writers of results."""
