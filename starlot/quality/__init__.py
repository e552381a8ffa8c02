"""Data quality checks for the source, deliveries and warehouse. They report issues without correcting them."""
