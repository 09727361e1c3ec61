"""Graph algorithms on edge and vertex DataFrames."""
