"""Exact substring deduplication using a distributed merge sort of suffixes.

``anchors`` selects the suffixes, ``runs`` front-codes and merges them, ``windows`` finds repeats
in the sorted suffixes, and ``dedup`` is the Spark job.
"""
