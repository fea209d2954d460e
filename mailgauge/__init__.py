"""Parse messages, compute counts and trace replies in very large mail archives with PySpark.

``functions`` contains column expressions, and ``operators``, ``graph`` and ``learning`` contain
DataFrame transformations. ``sources`` handles I/O, ``streaming`` updates results incrementally
from a stream, and ``plans`` combines them into jobs that run on a directory of tables.
"""

__version__ = "0.1.0"
