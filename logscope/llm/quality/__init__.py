"""Score text quality with an additive model whose terms are lookup tables."""
