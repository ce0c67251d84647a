"""Readers and writers for landing files, ledger tables, output zones and scratch tables."""
