"""Web archives (WARC 1.1) with payload deduplication and a two-level capture index.

A collection is a folder. ``archives`` holds the records and ``index`` holds the blocks of index
lines, both as multi-member gzip files. ``directory`` is a small table listing the blocks. It is
written last, and only files reachable from it belong to the collection, so failed or duplicate task
attempts are safe.
"""
