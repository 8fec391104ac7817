"""Command-line interface: `python -m skytally COMMAND ...`."""
