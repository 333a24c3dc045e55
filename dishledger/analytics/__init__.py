"""Menu, order, customer and courier analytics built on the warehouse's source feeds."""
