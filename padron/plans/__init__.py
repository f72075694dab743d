"""The tables and reports built from the registries."""
