"""Readers that parse raw inputs into typed tables, and writers for reports and sheets."""
