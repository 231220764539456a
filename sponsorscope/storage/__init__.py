"""Shared storage utilities used by operators and sources: file operations and scratch space."""
