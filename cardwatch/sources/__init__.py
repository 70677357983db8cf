"""Readers and writers for the landing folder, workbooks, warehouse tables and exports."""
