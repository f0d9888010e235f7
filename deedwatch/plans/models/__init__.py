"""ML models trained on the tables to guide checks, retries and capacity planning."""
