"""Common queries that each apply a single operator to full tables and serve as its usage example."""
