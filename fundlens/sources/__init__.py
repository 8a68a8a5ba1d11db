"""Reading and writing: input tables, CSV, delivered files, published outputs and scratch space."""
