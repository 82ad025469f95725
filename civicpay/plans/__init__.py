"""The reports, checks and jobs, as lazy DataFrame plans."""
