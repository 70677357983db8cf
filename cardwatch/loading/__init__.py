"""Load landing files through staging into the fact and dimension tables."""
