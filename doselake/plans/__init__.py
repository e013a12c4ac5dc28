"""Jobs that load logs, audit deliveries and maintain the loaded tables."""
