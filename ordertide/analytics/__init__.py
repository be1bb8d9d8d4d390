"""Reports on sales, customers, the order lifecycle and pipeline health."""
