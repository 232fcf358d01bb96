"""Scalable query plan helpers: lineage truncation, partition sizing, skew and global ordering."""
