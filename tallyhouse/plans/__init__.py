"""Business logic, with one package per domain.

Each package declares its tables and builds its reports as DataFrame transformations. Its ``jobs``
read one directory and write another, and its ``queries`` each query a directory of tables.
"""
