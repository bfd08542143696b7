"""Reports, audits and load jobs composed from the operators."""
