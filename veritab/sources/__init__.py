"""Reading delimited deliveries and publishing results."""
