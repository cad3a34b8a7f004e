"""Reusable DataFrame transformations that stay parallel under heavy key skew.

Operators that repeat an expression over many columns build it as a SQL string: Spark parses that in
one call, whereas the equivalent ``Column`` tree would need a JVM call for every node.
"""
