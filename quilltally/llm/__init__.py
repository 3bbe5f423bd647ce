"""Text corpus preprocessing for language model training.

Each module implements one DataFrame operator, and ``jobs`` applies them to a directory of tables.
The rest of the library does not depend on this package.

All operators process texts without truncation and return an empty result for empty input. Extra
columns never affect an operator: filters pass them through, and other operators ignore them.
"""
