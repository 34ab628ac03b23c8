"""End-to-end jobs that process inputs and write their results to an output folder."""
