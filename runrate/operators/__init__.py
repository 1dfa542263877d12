"""DataFrame transformations.

Operators do not read the system clock or publish output. A few stage intermediate results in
scratch storage, which triggers Spark jobs when they are called; their docstrings explain why.
"""
