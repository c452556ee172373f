"""Model-based imputation for values that rules cannot repair."""
