"""Generic DataFrame transformations that do not depend on any specific table.

All are designed for skewed data, where one key may hold a third of the rows. Aggregations and top-k selections reduce
rows before the shuffle, joins keep a plan shape that lets Spark split skewed partitions, and operators that need a
whole group at once (``allocation``, ``sequences``) distribute hot groups across many tasks.
"""
