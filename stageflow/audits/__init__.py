"""Data quality audits for invalid inputs, skipped records and inconsistencies introduced by loads."""
