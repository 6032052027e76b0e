"""Tables maintained by Structured Streaming queries.

Each job takes a streaming DataFrame and an output directory, and returns a ``LiveTable``. Its
result does not depend on arrival order, micro-batch boundaries or restarts.
"""
