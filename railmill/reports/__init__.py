"""Read-only reports over the raw tables.

In all reports, feed rows are deduplicated, ids and other strings match exactly, and strings sort by
code point. A report covers all keys unless an option filters it to a list or DataFrame of keys.
"""
