"""End-to-end jobs composed from operators: labels, the modelling table,
portfolio reports, model training and profiling reports."""
