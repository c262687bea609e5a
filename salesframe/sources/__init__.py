"""Inputs and outputs: warehouse tables, CSV files, CSV extracts and work folders."""
