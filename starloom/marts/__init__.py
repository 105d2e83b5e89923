"""Reports on revenue, customers, products and shipping, built on the denormalized star schema."""
