"""Legacy data analysis for migration planning: hierarchies, duplicates, record linkage and outliers."""
