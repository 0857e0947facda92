"""Generic DataFrame transformations, independent of any specific log schema."""
