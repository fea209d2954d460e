"""Byte-level BPE and sequence packing of tokenised documents for training.

Token ids are packed into a single binary value as little-endian unsigned 32-bit integers. This is
the format trainers read, and it lets Spark copy the ids as one block instead of element by element.
"""
