"""Reports on the sales data and the Gold star schema."""
