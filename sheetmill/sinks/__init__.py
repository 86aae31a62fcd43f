"""Outputs: atomically updated tables and document files."""
