"""Graph and matrix operators implemented as DataFrame transformations."""
