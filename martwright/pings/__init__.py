"""Weekly usage pings from customers' self-hosted installations."""
