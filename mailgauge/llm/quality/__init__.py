"""Interpretable quality rules learned from labelled documents."""
