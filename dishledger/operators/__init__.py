"""Generic DataFrame operators, parameterized by keys and columns and independent of the food domain.

Every operator is designed for skewed data, where a single key may account for a third of all rows.
"""
