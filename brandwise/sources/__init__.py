"""Readers and writers for feed files, stored tables, published outputs and scratch space."""
