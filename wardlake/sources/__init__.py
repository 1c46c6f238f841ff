"""Storage access for input datasets, the landing folder, the lake, the warehouse and scratch space."""
