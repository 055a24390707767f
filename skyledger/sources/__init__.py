"""Reading inputs, publishing outputs and archiving downloads."""
