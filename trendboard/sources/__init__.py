"""Readers for report files, warehouse tables and streams."""
