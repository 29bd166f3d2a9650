"""Reports over the stored tables, the staged runs and the raw archive."""
