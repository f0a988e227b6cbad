"""DataFrame-in, DataFrame-out operators: cleaning, de-duplication, axes, shares and factors."""
