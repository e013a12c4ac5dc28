"""Statistical and machine learning models for the loaded tables and pending logs."""
