"""Row-by-row reference implementations of each query in plain Python.

Each function is named after a query, takes ``Tables`` and yields the expected rows as tuples.
They share no code with the library.
"""
