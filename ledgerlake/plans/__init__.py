"""End-to-end plans: warehouse loads, the ETL run and the jobs over a table folder."""
