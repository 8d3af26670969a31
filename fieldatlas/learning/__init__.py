"""Machine learning jobs built on the inventory and the query log."""
