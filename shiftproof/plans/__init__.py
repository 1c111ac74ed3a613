"""Migration plans and the check, load and validation workflows that use them."""
