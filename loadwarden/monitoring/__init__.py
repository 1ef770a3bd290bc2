"""Reports on the run log and the message log of the packages that load the warehouse."""
