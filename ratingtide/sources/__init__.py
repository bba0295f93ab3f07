"""Readers for raw and typed inputs, and writers for results."""
