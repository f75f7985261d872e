"""Column helpers: sequence ordering, hash keys and the frame codec."""
