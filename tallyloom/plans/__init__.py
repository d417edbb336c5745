"""The jobs, one package per subject: community feedback, the game catalog, game reviews and the tryout roster.

In each package, `queries` runs the jobs on a folder of input tables, and `sql` states the same results in
DuckDB's SQL, for the tests to compare with.
"""
