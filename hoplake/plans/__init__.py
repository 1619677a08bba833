"""The bronze, silver and gold jobs, run individually or as a daily pipeline."""
