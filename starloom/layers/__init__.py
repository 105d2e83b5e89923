"""Pure DataFrame transformations that define the silver and gold layers."""
