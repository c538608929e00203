"""Generic DataFrame operators, independent of the crime report domain."""
