"""Readers and writers: vendor files, stored tables, reports and scratch space."""
