"""Row-level definitions, written as Spark SQL expressions.

Each business term (login, engine, week) is defined once and shared by batch and streaming jobs.
Expressions are SQL strings because Spark parses a string in a single JVM call, whereas building
the same expression from ``Column`` operators takes a dozen calls per operator.
"""
