"""Readers for tables, uploaded sheets, link lists, captured responses and captured pages."""
