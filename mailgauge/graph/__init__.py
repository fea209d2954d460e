"""Iterative algorithms on contact graphs and message graphs.

Each iteration is materialized to shared storage, so losing an executor requires recomputing at
most part of one iteration.
"""
