"""Readers and writers for mail files, archives, bundles, text and saved tables.

This package never deletes or overwrites existing data.
"""
