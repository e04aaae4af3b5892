"""DataFrame building blocks: households, weighted shares and rates, vintages, scales."""
