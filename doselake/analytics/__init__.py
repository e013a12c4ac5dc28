"""Reports on the loaded tables: output, quality, malfunctions and parameter changes."""
