"""Generic DataFrame-in, DataFrame-out operators."""
