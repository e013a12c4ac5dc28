"""Writers that publish output with an atomic rename and never delete existing data."""
