"""Structured Streaming versions of the batch loads, which update warehouse tables incrementally.

Data can arrive arbitrarily late, so these queries do not use watermarks. Unbounded state is kept in warehouse
tables rather than in executor memory.
"""
